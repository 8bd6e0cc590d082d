-- uses: messages
SELECT source_site, topic, count(*) AS received,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'unknown_table') AS unknown_table,
       count(*) FILTER (outcome = 'missing_location') AS missing_location,
       count(*) FILTER (outcome = 'missing_id') AS missing_id,
       count(*) FILTER (outcome = 'keyed') AS keyed,
       count(DISTINCT (record_id, site)) FILTER (outcome = 'keyed') AS records,
       keyed - count(DISTINCT payload) FILTER (outcome = 'keyed') AS redelivered
FROM (
    SELECT *, CASE
        WHEN txt IS NULL THEN 'malformed'
        WHEN route IS NULL THEN 'unknown_table'
        WHEN site IS NULL OR location_id = 0 AND topic <> 'dbo.MachineMapping' THEN 'missing_location'
        WHEN record_id IS NULL THEN 'missing_id'
        ELSE 'keyed' END AS outcome
    FROM messages
)
GROUP BY source_site, topic
