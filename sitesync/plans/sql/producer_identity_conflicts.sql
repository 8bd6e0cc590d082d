-- uses: beats
SELECT producer_id, location_id, count(*) AS beats, min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen, count(*) FILTER (before <> location_id) AS takeovers,
       bool_or(is_last) AS holds_row
FROM (
    SELECT *, lag(location_id) OVER in_order AS before, lead(seq) OVER in_order IS NULL AS is_last
    FROM beats WHERE location_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY producer_id ORDER BY seq)
)
GROUP BY producer_id, location_id
QUALIFY count(*) OVER (PARTITION BY producer_id) > 1
