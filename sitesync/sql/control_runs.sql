-- uses: latest
-- The quality-control runs that name their machine and control and have a numeric value.
SELECT * FROM (
    SELECT location_id, num['MachineFid'] AS machine_fid, txt['Parameter'] AS parameter_code,
           txt['LotID'] AS lot_id, txt['ControlLevel'] AS control_level,
           try_cast(txt['ResultValue'] AS DOUBLE) AS reading
    FROM latest
    WHERE topic = 'dbo.QCIntegrationTable'
      AND regexp_full_match(txt['ResultValue'], ' *-?[0-9]{1,15}(\.[0-9]+)? *')
) WHERE COLUMNS(*) IS NOT NULL
