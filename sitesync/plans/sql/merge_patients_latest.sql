-- uses: latest
SELECT record_id AS patient_master_id, txt['PatientID'] AS patient_id,
       txt['PatientName'] AS patient_name, txt['DOB'] AS dob, txt['Gender'] AS gender,
       txt['PatLocationID'] AS pat_location_id, txt['PatLocationName'] AS pat_location_name,
       ts['CreateDate'] AS create_date, ts['ModifiedDate'] AS modified_date, location_id,
       try_cast(num['IsSync'] AS INTEGER) AS is_sync, seq
FROM latest WHERE topic = 'dbo.Patient_Details'
