-- uses: valid
SELECT seq, field_name, record_id AS patient_master_id, location_id,
       before[field_name] AS old_value, txt[field_name] AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'wiped'
            ELSE 'changed' END AS change_kind
FROM (
    SELECT *, lag(txt) OVER (PARTITION BY record_id, location_id ORDER BY seq) AS before,
           unnest(['PatientID', 'PatientName', 'DOB', 'Gender', 'PatLocationID', 'PatLocationName'])
               AS field_name
    FROM valid WHERE topic = 'dbo.Patient_Details'
)
WHERE before IS NOT NULL AND old_value IS DISTINCT FROM new_value
