-- The lines of the .log files. logged_at, log_level and message are null except on header lines.
SELECT * EXCLUDE (header), try_strptime(header.stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
       CASE WHEN logged_at IS NOT NULL THEN header.level END AS log_level,
       CASE WHEN logged_at IS NOT NULL THEN header.message END AS message
FROM (
    SELECT *, regexp_extract(line_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) (.*)$',
                             ['stamp', 'level', 'message']) AS header
    FROM (
        SELECT file_id, source_site, generate_subscripts(lines, 1)::INTEGER AS line_no,
               unnest(lines) AS line_text
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(file_text, '\r?\n$', ''), '\r?\n') AS lines
            FROM log_files WHERE suffix(file_name, '.log') AND file_text <> ''
        )
    )
)
