-- uses: guarded
SELECT seq, topic, record_id, location_id, modified_date,
       max(modified_date) OVER (PARTITION BY topic, location_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM guarded WHERE seq IS NOT NULL
QUALIFY modified_date < newest_seen - INTERVAL 1 HOUR
