-- uses: guarded
SELECT location_id, before + 1 AS gap_from, record_id - 1 AS gap_to,
       record_id - before - 1 AS missing_ids
FROM (
    SELECT *, lag(record_id) OVER (PARTITION BY location_id ORDER BY record_id) AS before
    FROM guarded WHERE topic = 'dbo.Orders' AND turn = 1
)
WHERE record_id - before > 1
