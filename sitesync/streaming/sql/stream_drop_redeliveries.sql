SELECT seq, topic, source_site, arrived_at FROM change_feed
QUALIFY coalesce(
    arrived_at > lag(arrived_at) OVER (PARTITION BY topic, source_site, payload ORDER BY seq)
                 + INTERVAL 1 HOUR,
    true)
