WITH times AS (
    SELECT source_site, test_code,
           (epoch_us(result_received_date) - epoch_us(created_date)) / 60e6 AS taken
    FROM (SELECT DISTINCT source_site, result_id, test_code, created_date, result_received_date
          FROM site_results)
    WHERE result_id IS NOT NULL AND test_code IS NOT NULL AND result_received_date >= created_date
), chain AS (
    SELECT test_code, list_sort(list(taken))[(50 * count(*) + 99) // 100] AS chain_p50_minutes
    FROM times GROUP BY test_code
)
SELECT source_site, test_code, count(*) AS results, avg(taken) AS mean_minutes,
       list_sort(list(taken))[(50 * count(*) + 99) // 100] AS p50_minutes,
       list_sort(list(taken))[(90 * count(*) + 99) // 100] AS p90_minutes, chain_p50_minutes
FROM times JOIN chain USING (test_code)
GROUP BY source_site, test_code, chain_p50_minutes
