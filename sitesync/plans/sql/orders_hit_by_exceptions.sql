SELECT o.source_site, order_id, count(DISTINCT id) AS exceptions, min(logged_at) AS first_fault_at,
       max(logged_at) AS last_fault_at, list_sort(list_distinct(list(error_code))) AS error_codes,
       max(db_status) AS order_status
FROM site_orders o
JOIN site_utility_exceptions e
  ON e.source_site = o.source_site AND upper(trim(e.barcode_no, ' ')) = upper(trim(o.barcode_no, ' '))
WHERE order_id IS NOT NULL AND id IS NOT NULL AND trim(o.barcode_no, ' ') <> ''
GROUP BY ALL
