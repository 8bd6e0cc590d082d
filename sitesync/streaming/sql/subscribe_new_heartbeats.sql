-- uses: beats
SELECT seq, producer_id, producer_name, location_id, sent_at FROM beats
WHERE coalesce(seq > (SELECT max(seq) FROM heartbeat_feed WHERE arrived_at < '2025-03-10 11:30:00'), true)
