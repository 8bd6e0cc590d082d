-- uses: merged_results
WITH at_site AS (
    SELECT result_id, source_site AS location_id, db_status, result_text
    FROM site_results WHERE result_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY result_id, source_site
                               ORDER BY modified_date DESC, db_status DESC, result_text DESC) = 1
)
SELECT result_id, location_id,
       CASE WHEN s.result_id IS NULL THEN 'only_at_centre'
            WHEN c.result_id IS NULL THEN 'only_at_site'
            WHEN s.db_status IS DISTINCT FROM c.db_status THEN 'status_differs'
            WHEN s.result_text IS DISTINCT FROM c.result_text THEN 'value_differs' END AS finding,
       s.db_status AS site_status, c.db_status AS centre_status,
       s.result_text AS site_result, c.result_text AS centre_result
FROM at_site s FULL JOIN merged_results c USING (result_id, location_id)
WHERE finding IS NOT NULL AND (s.result_id IS NULL OR s.db_status BETWEEN 1 AND 5)
