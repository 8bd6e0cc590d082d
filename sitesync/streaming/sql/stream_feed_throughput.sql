SELECT date_trunc('hour', arrived_at) AS window_start, source_site, count(*) AS messages,
       count(DISTINCT topic) AS topics, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       max(coalesce(strlen(payload), 0)) AS largest_payload_bytes
FROM change_feed GROUP BY ALL
