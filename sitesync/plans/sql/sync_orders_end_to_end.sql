WITH sent AS (
    SELECT * FROM site_orders
    WHERE is_sync = 0 AND db_status BETWEEN 1 AND 5 AND created_date >= '2025-03-07'
      AND order_id IS NOT NULL AND location_id <> 0
    QUALIFY row_number() OVER (PARTITION BY order_id, location_id
                               ORDER BY db_status DESC, modified_date, created_date, test_code) = 1
), applied AS (
    SELECT s.*, CASE WHEN c.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM sent s
    LEFT JOIN central_orders c ON c.order_id = s.order_id AND c.location_id = s.location_id
    WHERE c.order_id IS NULL OR s.db_status > c.db_status
)
SELECT order_id, location_id, test_code, db_status, created_date, modified_date, origin FROM applied
UNION ALL
SELECT order_id, location_id, test_code, db_status, created_date, modified_date, 'stored'
FROM central_orders ANTI JOIN applied USING (order_id, location_id)
