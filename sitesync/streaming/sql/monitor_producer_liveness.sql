-- uses: last_beats
SELECT producer_id, producer_name, location_id, sent_at AS last_heartbeat,
       (sent_at >= '2025-03-10 11:59:00')::INTEGER AS status
FROM last_beats
