-- uses: merged_results, latest
SELECT r.result_id, r.location_id, r.order_id, r.parameter_code, r.result_text, r.db_status,
       CASE WHEN o.seq IS NULL THEN c.barcode_no ELSE m.txt['BarcodeNo'] END AS barcode_no,
       o.db_status AS order_status, p.txt['PatientID'] AS patient_id,
       p.txt['PatientName'] AS patient_name, l.location_name
FROM merged_results r
LEFT JOIN winners o
       ON o.topic = 'dbo.Orders' AND o.record_id = r.order_id AND o.location_id = r.location_id
LEFT JOIN central_orders c ON c.order_id = o.record_id AND c.location_id = o.location_id
LEFT JOIN messages m ON m.seq = o.seq
LEFT JOIN latest p ON p.topic = 'dbo.Patient_Details' AND p.record_id = r.patient_master_id
                  AND p.location_id = r.location_id
LEFT JOIN site_locations l ON l.location_id = r.location_id
