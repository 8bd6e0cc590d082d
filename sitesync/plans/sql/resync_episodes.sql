-- uses: messages
WITH marked AS (
    SELECT source_site, arrived_at,
           arrived_at - lag(arrived_at) OVER (PARTITION BY source_site ORDER BY arrived_at)
               > INTERVAL 600 SECOND AS opens
    FROM messages
    WHERE route IS NOT NULL
      AND num[CASE topic WHEN 'dbo.KafkaBrokerStatus' THEN 'issync' ELSE 'IsSync' END] = 1
)
SELECT source_site, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_site ORDER BY arrived_at) AS episode
      FROM marked)
GROUP BY source_site, episode HAVING count(*) >= 5
