-- uses: messages
-- The well-formed result messages as typed rows.
SELECT seq, record_id AS result_id, num['OrderID'] AS order_id,
       num['PatientMasterID'] AS patient_master_id, txt['MacDataGuid'] AS mac_data_guid,
       txt['ParameterCode'] AS parameter_code, txt['TestCode'] AS test_code,
       txt['Result'] AS result_text, txt['ResultType'] AS result_type, db_status,
       ts['CreatedDate'] AS created_date, ts['ResultReceivedDate'] AS result_received_date,
       ts['ResultUpdateDate'] AS result_update_date, ts['ModifiedDate'] AS modified_date,
       num['MachineFID'] AS machine_fid, location_id, try_cast(num['IsSync'] AS INTEGER) AS is_sync,
       txt['InstrumentId'] AS instrument_id
FROM messages WHERE topic = 'dbo.Test_Parameters' AND txt IS NOT NULL
