-- uses: valid
SELECT topic, location_id, messages, negative_lags, lags[(50 * messages + 99) // 100] AS p50_seconds,
       lags[(95 * messages + 99) // 100] AS p95_seconds,
       lags[(99 * messages + 99) // 100] AS p99_seconds, lags[-1] AS max_seconds
FROM (
    SELECT topic, location_id, count(*) AS messages,
           count(*) FILTER (arrived_at < ts['ModifiedDate']) AS negative_lags,
           list_sort(list((epoch_us(arrived_at) - epoch_us(ts['ModifiedDate'])) / 1e6)) AS lags
    FROM valid
    WHERE topic IN ('dbo.Orders', 'dbo.Test_Parameters') AND num['IsSync'] = 0
      AND ts['ModifiedDate'] IS NOT NULL
    GROUP BY ALL
)
