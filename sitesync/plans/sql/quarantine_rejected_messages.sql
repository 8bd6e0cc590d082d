-- uses: guarded
SELECT * FROM (
    SELECT seq, topic, source_site, payload, CASE
        WHEN txt IS NULL THEN 'malformed_json'
        WHEN route IS NULL THEN 'unknown_table'
        WHEN site IS NULL OR location_id = 0 AND topic <> 'dbo.MachineMapping' THEN 'missing_location'
        WHEN record_id IS NULL
          OR topic = 'dbo.MachineMapping' AND num['IsSync'] = 0 AND num['IsDeleted'] IS DISTINCT FROM 1
             AND (num['MachineFId'] IS NULL OR num['TestParamFID'] IS NULL) THEN 'missing_key'
        WHEN seq IN (SELECT seq FROM guarded
                     WHERE turn > 1 AND (held_status IS NULL OR status_sent AND db_status IS NULL))
        THEN 'null_status'
    END AS reason
    FROM messages
) WHERE reason IS NOT NULL
