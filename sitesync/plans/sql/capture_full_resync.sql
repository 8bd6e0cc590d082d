-- uses: site_rows
SELECT topic, source_site, record_id, location_id, modified_date, is_sync
FROM site_rows WHERE resent AND table_name NOT IN ('site_machines', 'site_locations')
