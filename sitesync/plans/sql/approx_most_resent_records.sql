-- uses: valid
SELECT topic, record_id, location_id, count(*) AS approx_messages
FROM valid WHERE route = 'clinical' OR topic IN ('dbo.LogException', 'dbo.Machine')
GROUP BY topic, record_id, location_id
QUALIFY count(*) * 1000 > sum(count(*)) OVER ()
