-- uses: guarded
SELECT record_id AS order_id, location_id, (row_number() OVER held)::INTEGER AS version_no,
       db_status, seq, arrived_at AS valid_from, lead(arrived_at) OVER held AS valid_to,
       lead(turn) OVER held IS NULL AS is_current
FROM guarded WHERE topic = 'dbo.Orders' AND takes_effect
WINDOW held AS (PARTITION BY record_id, location_id ORDER BY turn)
