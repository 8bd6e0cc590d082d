-- uses: control_runs
SELECT location_id, machine_fid, parameter_code, lot_id, control_level, count(*) AS runs,
       avg(reading) AS mean_value, stddev_samp(reading) AS sd_value, any_value(peers) AS peer_mean
FROM (SELECT *, avg(reading) OVER (PARTITION BY parameter_code, lot_id, control_level) AS peers
      FROM control_runs)
GROUP BY ALL
