-- uses: site_rows
SELECT topic, source_site, record_id, location_id, modified_date FROM site_rows WHERE due
