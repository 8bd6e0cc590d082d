-- uses: valid
-- Each record's last valid arrival.
SELECT * FROM valid QUALIFY seq = max(seq) OVER (PARTITION BY topic, record_id, location_id)
