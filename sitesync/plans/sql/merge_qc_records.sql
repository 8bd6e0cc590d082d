-- uses: latest
SELECT record_id AS qc_id, location_id, seq, num['MachineFid'] AS machine_fid,
       txt['Parameter'] AS parameter_code, txt['LotID'] AS lot_id,
       txt['ControlLevel'] AS control_level, txt['ResultValue'] AS result_value, txt['Unit'] AS unit,
       try_cast(num['Dbstatus'] AS INTEGER) AS db_status,
       txt['DateTimeofResult'] AS date_time_of_result, txt['Modifieddate'] AS modified_date
FROM latest WHERE topic = 'dbo.QCIntegrationTable'
