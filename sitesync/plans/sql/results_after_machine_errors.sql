SELECT source_site, result_id, machine_fid, result_received_date,
       count(DISTINCT (id, logged_at)) AS errors, max(logged_at) AS last_error_at
FROM site_results JOIN site_log_exceptions USING (source_site, machine_fid)
WHERE result_id IS NOT NULL AND id IS NOT NULL AND lower(trim(log_type, ' ')) = 'error'
  AND result_received_date BETWEEN logged_at AND logged_at + INTERVAL 600 SECOND
GROUP BY ALL
