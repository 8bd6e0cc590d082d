-- uses: device_batches
SELECT seq, batch_no, topic AS table_name, record_id::VARCHAR AS record_id, site
FROM device_batches WHERE NOT void
