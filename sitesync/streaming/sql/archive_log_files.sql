-- uses: log_lines
SELECT file_id, f.source_site, picked_up_at::DATE AS archive_date,
       left(file_name, -4) || strftime(picked_up_at, '_%H-%M-%S.log') AS archived_name,
       coalesce(line_no, 0) AS line_no, line_text
FROM log_files f LEFT JOIN log_lines USING (file_id) WHERE suffix(file_name, '.log')
