-- uses: latest
SELECT topic, record_id, location_id, seq, ts['ModifiedDate'] AS modified_date,
       txt['MessageString'] AS message_string, txt['ErrorCode'] AS error_code,
       ts['Timestamp'] AS logged_at
FROM latest WHERE topic = 'dbo.LogException'
UNION ALL BY NAME
SELECT topic, record_id, location_id, seq, ts['ModifiedDate'] AS modified_date,
       txt['MachineName'] AS machine_name, txt['QCStatus'] AS qc_status,
       try_cast(num['IsDeleted'] AS INTEGER) AS is_deleted
FROM latest WHERE topic = 'dbo.Machine'
