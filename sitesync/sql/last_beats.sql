-- uses: beats
-- Each producer's last arrival.
SELECT * FROM beats QUALIFY seq = max(seq) OVER (PARTITION BY producer_id)
