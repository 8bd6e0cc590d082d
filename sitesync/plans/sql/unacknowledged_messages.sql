WITH objects AS MATERIALIZED (
    SELECT source_site, received_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM ack_feed WHERE received_at <= '2025-03-10 12:00:00'
), answers AS (
    SELECT source_site, received_at, body ->> '$.table' AS topic, body ->> '$.site' AS site, CASE
        WHEN json_type(body, '$.record_id') = 'BOOLEAN' THEN ((body ->> '$.record_id') = 'true')::BIGINT
        WHEN regexp_full_match(body ->> '$.record_id', '-?[0-9]+')
        THEN try_cast(body ->> '$.record_id' AS BIGINT)
    END AS record_id
    FROM objects
)
SELECT s.*, min(a.received_at) AS acknowledged_at,
       CASE WHEN min(a.received_at) IS NULL THEN 'missing' ELSE 'late' END AS finding
FROM device_outbox s
LEFT JOIN answers a ON a.source_site = s.source_site AND a.topic = s.topic
    AND a.record_id = s.record_id AND a.site = s.site AND a.received_at >= s.sent_at
WHERE s.sent_at <= '2025-03-10 11:59:00'
GROUP BY s.send_id, s.source_site, s.topic, s.record_id, s.site, s.sent_at
HAVING coalesce(min(a.received_at) > s.sent_at + INTERVAL 60 SECOND, true)
