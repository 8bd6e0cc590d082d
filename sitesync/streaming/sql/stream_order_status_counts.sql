-- uses: winners
SELECT location_id, db_status, count(*) AS orders FROM winners WHERE topic = 'dbo.Orders' GROUP BY ALL
