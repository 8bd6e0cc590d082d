-- uses: device_batches
SELECT max(seq) AS seq, topic, arg_min(record_id, seq) AS record_id, site,
       CASE WHEN topic = 'dbo.AppVersionLog' THEN 1
            ELSE try_cast(arg_max_null(num['IsSync'], seq) AS INTEGER) END AS is_sync
FROM device_batches WHERE NOT void AND NOT skipped
GROUP BY topic, site,
         CASE WHEN is_mapping THEN [num['MachineFId'], num['TestParamFID']] ELSE [record_id] END
