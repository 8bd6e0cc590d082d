WITH RECURSIVE kept(parameter_code, reading, pass) AS (
    SELECT parameter_code, try_cast(result_text AS DOUBLE), 0
    FROM (SELECT DISTINCT source_site, result_id, parameter_code, result_text
          FROM site_results WHERE db_status = 5)
    WHERE result_id IS NOT NULL AND parameter_code IS NOT NULL
      AND regexp_full_match(result_text, ' *-?[0-9]{1,15}(\.[0-9]+)? *')
    UNION ALL
    SELECT parameter_code, reading, pass + 1
    FROM (
        SELECT *, abs(reading - avg(reading) OVER peers) > 3 * nullif(stddev_samp(reading) OVER peers, 0)
                  AS outlier
        FROM kept WHERE pass < 20 WINDOW peers AS (PARTITION BY parameter_code)
    )
    QUALIFY bool_or(outlier) OVER (PARTITION BY parameter_code) AND NOT outlier
)
SELECT parameter_code, max(count(*)) OVER (PARTITION BY parameter_code) AS total_values,
       count(*) AS kept_values, pass AS rounds, avg(reading) AS mean_value,
       stddev_samp(reading) AS sd_value, min(reading) AS lowest, max(reading) AS highest
FROM kept GROUP BY parameter_code, pass
QUALIFY pass = max(pass) OVER (PARTITION BY parameter_code)
