-- uses: beats
WITH covers AS (
    SELECT producer_id, epoch_us(sent_at) - epoch_us(TIMESTAMP '2025-03-10 11:00:00') AS moment,
           least(greatest(moment, 0), 3600000000) AS since,
           least(greatest(moment + 60000000, 0), 3600000000) AS until
    FROM (SELECT DISTINCT producer_id, sent_at FROM beats)
)
SELECT producer_id, count(*) AS beats, sum(until - greatest(since, covered)) / 1e6 AS alive_seconds,
       alive_seconds / 3600 AS availability,
       greatest(max(since - covered), 3600000000 - max(until)) / 1e6 AS longest_dead_seconds
FROM (SELECT *, lag(until, 1, 0) OVER (PARTITION BY producer_id ORDER BY moment) AS covered FROM covers)
GROUP BY producer_id
