-- uses: last_beats
WITH producers AS (
    SELECT try_cast(location_id AS BIGINT) AS location_id,
           count(*) FILTER (sent_at >= '2025-03-10 11:59:00') AS alive,
           count(*) FILTER (sent_at < '2025-03-10 11:59:00') AS dead
    FROM last_beats WHERE regexp_full_match(location_id, '[0-9]{1,18}') GROUP BY 1
), senders AS (
    SELECT source_site AS location_id, max(arrived_at) AS last_change_at FROM change_feed GROUP BY 1
)
SELECT location_id, l.location_id IS NOT NULL AS listed, location_name,
       coalesce(alive, 0) AS alive_producers, coalesce(dead, 0) AS dead_producers, last_change_at,
       CASE WHEN alive IS NULL THEN 'unknown' WHEN dead = 0 THEN 'up' WHEN alive = 0 THEN 'down'
            ELSE 'partial' END AS state
FROM site_locations l FULL JOIN producers USING (location_id) FULL JOIN senders USING (location_id)
