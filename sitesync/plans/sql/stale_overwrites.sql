-- uses: latest
SELECT topic, record_id, location_id, l.seq AS stored_seq, l.ts['ModifiedDate'] AS stored_modified,
       v.seq AS newest_seq, v.ts['ModifiedDate'] AS newest_modified
FROM latest l JOIN valid v USING (topic, record_id, location_id)
WHERE stored_modified < newest_modified
  AND topic IN ('dbo.Patient_Details', 'dbo.UtilityException', 'dbo.LocationMaster',
                'dbo.ProductAuth_Table', 'dbo.ExtTestCodeConfiguration', 'dbo.LogException',
                'dbo.Machine')
QUALIFY row_number() OVER (PARTITION BY topic, record_id, location_id
                           ORDER BY newest_modified DESC, v.seq DESC) = 1
