-- uses: guarded
WITH held AS (
    SELECT record_id AS order_id, location_id, seq FROM guarded
    WHERE topic = 'dbo.Orders' AND (seq IS NULL OR arrived_at <= '2025-03-06 12:00:00')
    WINDOW earlier AS (PARTITION BY record_id, location_id ORDER BY turn
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER earlier = 1
         OR first_value(db_status) OVER earlier IS NOT NULL AND db_status > max(db_status) OVER earlier
), replaced AS (
    SELECT order_id, location_id, max(seq) AS seq FROM held WHERE seq IS NOT NULL GROUP BY ALL
)
SELECT * FROM central_orders ANTI JOIN replaced USING (order_id, location_id)
UNION ALL
SELECT record_id, num['PatientMasterID'], txt['BarcodeNo'], txt['BarcodeNoID'], txt['TestCode'],
       txt['Sampletype'], txt['SampleTypeID'], ts['Samplecollectiontime'], db_status,
       ts['CreatedDate'], ts['ModifiedDate'], location_id, try_cast(num['IsSync'] AS INTEGER)
FROM valid SEMI JOIN replaced USING (seq)
