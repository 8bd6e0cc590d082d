-- uses: merged_results
SELECT result_id, location_id, db_status, r.result_text AS stored_result,
       s.result_text AS corrected_result, s.modified_date AS corrected_at, s.seq
FROM merged_results r JOIN sent_results s USING (result_id, location_id, db_status)
WHERE location_id <> 0 AND s.modified_date > r.modified_date
QUALIFY row_number() OVER (PARTITION BY result_id, location_id
                           ORDER BY s.modified_date DESC, s.seq DESC) = 1
    AND s.result_text IS DISTINCT FROM r.result_text
