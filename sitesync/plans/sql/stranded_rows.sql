-- uses: site_rows
SELECT table_name, source_site, record_id, created_at,
       CASE WHEN is_sync IS DISTINCT FROM 0 THEN 'bad_flag'
            WHEN NOT sendable THEN 'status_out_of_range'
            WHEN created_at IS NULL THEN 'no_time'
            ELSE 'too_old' END AS reason,
       resent AS resync_sends
FROM site_rows WHERE looks_back AND NOT due AND is_sync IS DISTINCT FROM 1
