-- uses: mappings
SELECT machine_fid, test_param_fid, location_id, stored_id, applied_seq, min(seq) AS delete_seq,
       arg_min(arrived_at, seq) AS deleted_at
FROM mappings
JOIN (
    SELECT machine_fid, test_param_fid, location_id, arg_min(record_id, seq) AS stored_id,
           max(seq) AS applied_seq
    FROM mappings WHERE applied GROUP BY ALL
) USING (machine_fid, test_param_fid, location_id)
WHERE num['IsDeleted'] = 1 AND seq > applied_seq
GROUP BY ALL
