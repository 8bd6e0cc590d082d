-- uses: log_lines
WITH cycles AS (
    SELECT file_id, line_no, source_site, substr(message, len('cycle start table=') + 1) AS topic,
           logged_at AS started_at, lead(line_no) OVER in_file AS next_no,
           lead(message) OVER in_file AS next_message, lead(logged_at) OVER in_file AS next_at
    FROM log_lines WHERE regexp_full_match(message, 'cycle (start|end|failed) table=[^ ]+')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY starts_with(message, 'cycle start')
)
SELECT c.file_id, c.line_no, c.source_site, topic, started_at,
       CASE next_message WHEN 'cycle end table=' || topic THEN 'completed'
            WHEN 'cycle failed table=' || topic THEN 'failed' ELSE 'unfinished' END AS outcome,
       CASE WHEN outcome <> 'unfinished' THEN (epoch_us(next_at) - epoch_us(started_at)) / 1e6 END
           AS duration_seconds,
       count(*) FILTER (starts_with(l.message, 'sent ')) AS sent,
       count(*) FILTER (starts_with(l.message, 'send failed ')) AS send_failures
FROM cycles c
LEFT JOIN log_lines l
       ON l.file_id = c.file_id AND l.line_no > c.line_no AND l.line_no < coalesce(next_no, 2147483647)
      AND regexp_extract(l.message, '^(?:sent|send failed) table=([^ ]+) id=[^ ]+$', 1) = topic
GROUP BY c.file_id, c.line_no, c.source_site, topic, started_at, next_message, next_at
