-- uses: log_lines, messages
SELECT source_site, topic, record_id, count(*) FILTER (starts_with(message, 'sent ')) AS sent_lines,
       count(*) FILTER (starts_with(message, 'send failed ')) AS failed_lines,
       max(logged_at) AS last_logged_at
FROM (
    SELECT *, regexp_extract(message, ' table=([^ ]+)', 1) AS topic,
           try_cast(regexp_extract(message, ' id=([0-9]+)$', 1) AS BIGINT) AS record_id
    FROM log_lines WHERE regexp_full_match(message, '(sent|send failed) table=[^ ]+ id=[0-9]{1,18}')
)
ANTI JOIN messages USING (source_site, topic, record_id)
GROUP BY ALL
