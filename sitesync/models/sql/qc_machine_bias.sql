-- uses: control_runs
WITH RECURSIVE fitted AS (
    SELECT *, 0::DOUBLE AS bias, 0 AS pass FROM control_runs WHERE reading > 0
    UNION ALL
    SELECT * EXCLUDE (bias, pass, level),
           avg(ln(reading) - level) OVER (PARTITION BY location_id, machine_fid), pass + 1
    FROM (
        SELECT *, avg(ln(reading) - bias) OVER (PARTITION BY parameter_code, lot_id, control_level)
                  AS level
        FROM fitted WHERE pass < 10
    )
)
SELECT location_id, machine_fid, count(*) AS runs, exp(any_value(bias)) AS bias_factor
FROM fitted WHERE pass = 10 GROUP BY ALL
