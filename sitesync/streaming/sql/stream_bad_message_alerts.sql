-- uses: messages
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(back) AS window_start, source_site,
       count(*) AS messages, count(*) FILTER (record_id IS NULL OR site IS NULL) AS bad_messages,
       bad_messages / count(*) AS bad_share
FROM (SELECT arrived_at, source_site, record_id, site, unnest([0, 15, 30, 45]) AS back FROM messages)
GROUP BY 1, 2 HAVING bad_messages * 20 >= count(*)
