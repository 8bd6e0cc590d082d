-- uses: valid
WITH firsts AS (
    SELECT * FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY topic, record_id, location_id)
)
SELECT r.record_id AS result_id, r.location_id, r.num['OrderID'] AS order_id, r.seq AS result_seq,
       o.seq AS order_seq, (epoch_us(r.arrived_at) - epoch_us(o.arrived_at)) / 1e6 AS wait_seconds
FROM firsts r
LEFT JOIN firsts o
       ON o.topic = 'dbo.Orders' AND o.record_id = r.num['OrderID'] AND o.location_id = r.location_id
      AND abs(epoch_us(r.arrived_at) - epoch_us(o.arrived_at)) <= 3600000000
WHERE r.topic = 'dbo.Test_Parameters'
