SELECT o.source_site, o.order_id, o.order_status, count(DISTINCT result_id) AS results,
       count(DISTINCT result_id) FILTER (result_text NOT IN ('', 'null')) AS filled_results,
       CASE WHEN results = 0 THEN 'no_results' WHEN filled_results = 0 THEN 'waiting'
            WHEN filled_results = results THEN 'complete' ELSE 'partial' END AS state,
       o.order_status IS NOT DISTINCT FROM 5 AND state <> 'complete' AS released_incomplete
FROM (
    SELECT source_site, order_id, max(db_status) AS order_status
    FROM site_orders WHERE order_id IS NOT NULL GROUP BY ALL
) o
LEFT JOIN site_results USING (source_site, order_id)
GROUP BY o.source_site, o.order_id, o.order_status
