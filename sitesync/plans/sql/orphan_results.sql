-- uses: merged_results
SELECT result_id, location_id, order_id, db_status, created_date,
       CASE WHEN order_id IS NULL THEN 'no_order_id' ELSE 'unknown_order' END AS reason
FROM merged_results r
ANTI JOIN guarded o
       ON o.topic = 'dbo.Orders' AND o.record_id = r.order_id AND o.location_id = r.location_id
