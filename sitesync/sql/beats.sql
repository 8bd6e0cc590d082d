-- uses: payloads
-- The heartbeats that name a producer and a readable time.
SELECT f.seq, f.arrived_at, p.txt['producer_id'] AS producer_id,
       p.txt['producer_name'] AS producer_name, p.txt['location_id'] AS location_id,
       p.ts['timestamp'] AS sent_at
FROM heartbeat_feed f
JOIN payloads p ON p.feed = 'heartbeat' AND p.seq = f.seq
WHERE p.txt['producer_id'] IS NOT NULL AND p.ts['timestamp'] IS NOT NULL
