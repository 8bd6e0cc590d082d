-- uses: site_rows
SELECT source_site, record_id AS result_id, modified_date, due AS captured, is_sync AS is_sync_before,
       CASE WHEN record_id IS NOT NULL AND bool_or(due) OVER (PARTITION BY source_site, record_id)
            THEN 1 ELSE is_sync END AS is_sync_after
FROM site_rows WHERE table_name = 'site_results'
