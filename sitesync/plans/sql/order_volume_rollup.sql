SELECT (3 - bit_count(grouping(source_site, order_date, test_code)))::INTEGER AS depth,
       source_site, order_date, test_code, count(DISTINCT (site, order_id)) AS orders,
       count(DISTINCT (site, order_id)) FILTER (db_status = 5) AS released_orders,
       count(DISTINCT (site, patient_master_id)) FILTER (patient_master_id IS NOT NULL) AS patients
FROM (
    SELECT * REPLACE (coalesce(nullif(upper(trim(test_code, ' ')), ''), 'UNKNOWN') AS test_code),
           source_site AS site, created_date::DATE AS order_date
    FROM site_orders WHERE order_id IS NOT NULL AND created_date IS NOT NULL
)
GROUP BY ROLLUP (source_site, order_date, test_code)
HAVING count(*) > 0
