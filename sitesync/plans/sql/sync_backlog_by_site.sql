-- uses: site_rows
SELECT table_name, source_site, count(*) AS total_rows, count(*) FILTER (is_sync = 0) AS unsynced,
       count(*) FILTER (due) AS next_cycle,
       min(coalesce(modified_date, created_at)) FILTER (is_sync = 0) AS oldest_unsynced
FROM site_rows GROUP BY ALL
