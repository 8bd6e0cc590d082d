-- uses: device_batches
SELECT batch_no,
       arg_min(CASE WHEN txt IS NULL THEN 'malformed_json' WHEN site IS NULL THEN 'missing_location'
                    ELSE 'missing_key' END, seq) FILTER (invalid) AS batch_reason,
       min(seq) AS first_seq, max(seq) AS last_seq, count(*) FILTER (invalid) AS quarantined,
       count(*) FILTER (NOT invalid) AS rescued
FROM device_batches WHERE void GROUP BY batch_no
