-- uses: guarded
SELECT seq, record_id AS order_id, location_id, db_status,
       CASE WHEN row_number() OVER earlier = 1 THEN 'insert'
            WHEN first_value(db_status) OVER earlier IS NOT NULL
             AND db_status > max(db_status) OVER earlier THEN 'update'
            ELSE 'unchanged' END AS action
FROM (
    SELECT false AS repaired, seq, record_id, location_id, db_status
    FROM guarded WHERE topic = 'dbo.Orders'
    UNION ALL
    SELECT true, seq, record_id, source_site, db_status
    FROM messages WHERE topic = 'dbo.Orders' AND record_id IS NOT NULL AND coalesce(location_id, 0) = 0
)
WINDOW earlier AS (PARTITION BY record_id, location_id ORDER BY repaired, seq NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY repaired
