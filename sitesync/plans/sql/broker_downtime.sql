-- uses: latest
WITH reports AS (
    SELECT location_id, record_id, ts['created_at'] AS created_at, num['IsRunning'] AS running,
           row_number() OVER in_time AS place, lead(ts['created_at']) OVER in_time AS next_at
    FROM latest
    WHERE topic = 'dbo.KafkaBrokerStatus' AND ts['created_at'] IS NOT NULL AND num['IsRunning'] IN (0, 1)
    WINDOW in_time AS (PARTITION BY location_id ORDER BY ts['created_at'], record_id)
)
SELECT location_id, arg_min(record_id, place) AS first_id, min(created_at) AS down_from,
       count(*) AS reports, arg_max_null(next_at, place) AS up_at,
       (epoch_us(up_at) - epoch_us(down_from)) / 1e6 AS down_seconds
FROM (SELECT *, place - row_number() OVER (PARTITION BY location_id ORDER BY place) AS run
      FROM reports WHERE running = 0)
GROUP BY location_id, run
