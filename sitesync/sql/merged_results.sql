-- uses: sent_results, winners
-- The central results once the whole feed is applied.
SELECT c.*, w.seq
FROM central_results c
JOIN winners w ON (w.record_id, w.location_id) = (c.result_id, c.location_id)
WHERE w.topic = 'dbo.Test_Parameters' AND w.seq IS NULL
UNION ALL BY NAME
SELECT * FROM sent_results SEMI JOIN winners USING (seq)
