-- uses: guarded
WITH effects AS (
    SELECT topic, record_id, location_id, arrived_at::DATE AS batch_date,
           row_number() OVER earlier = 1 AS inserts,
           first_value(arrived_at::DATE) OVER earlier IS DISTINCT FROM arrived_at::DATE
               AND first_value(db_status) OVER earlier IS NOT NULL
               AND db_status > max(db_status) OVER earlier AS replaces
    FROM guarded
    WINDOW earlier AS (PARTITION BY topic, record_id, location_id
                       ORDER BY arrived_at::DATE NULLS FIRST, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), days AS (
    SELECT batch_date, topic, count(*) AS messages, count(*) FILTER (inserts) AS inserted,
           count(DISTINCT (record_id, location_id)) FILTER (replaces) AS replaced
    FROM effects GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY topic ORDER BY batch_date NULLS FIRST))::BIGINT AS total_rows
FROM days QUALIFY batch_date IS NOT NULL
