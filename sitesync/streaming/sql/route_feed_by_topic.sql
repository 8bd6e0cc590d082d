-- uses: registry
SELECT topic, arrived_at::DATE AS arrival_date, coalesce(route, 'unknown') AS route,
       count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM change_feed LEFT JOIN registry USING (topic) GROUP BY ALL
