-- uses: log_lines
SELECT file_id, source_site, min(line_no) AS line_no, min(logged_at) AS logged_at,
       min(log_level) AS log_level, count(*)::INTEGER AS line_count,
       string_agg(coalesce(message, line_text), chr(10) ORDER BY line_no) AS message
FROM (SELECT *, count(logged_at) OVER (PARTITION BY file_id ORDER BY line_no) AS entry FROM log_lines)
GROUP BY file_id, source_site, entry
