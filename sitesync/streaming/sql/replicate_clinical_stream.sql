-- uses: winners, latest
SELECT topic, record_id, location_id, db_status, modified_date, seq FROM winners
UNION ALL
SELECT topic, record_id, location_id, NULL,
       ts[CASE topic WHEN 'dbo.Users' THEN 'modifiedDate'
                     WHEN 'dbo.KafkaBrokerStatus' THEN 'updated_at' ELSE 'ModifiedDate' END],
       seq
FROM latest WHERE route = 'clinical' AND topic NOT IN ('dbo.Orders', 'dbo.Test_Parameters')
