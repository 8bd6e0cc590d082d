-- uses: valid
-- Stored and sent versions of orders and results, and what each one meets when its turn comes.
SELECT *, turn = 1 OR coalesce(db_status > held_status, false) AS takes_effect
FROM (
    SELECT *, row_number() OVER earlier AS turn,
           CASE WHEN first_value(db_status) OVER earlier IS NOT NULL
                THEN max(db_status) OVER earlier END AS held_status
    FROM (
        SELECT topic, record_id, location_id, seq, arrived_at, db_status,
               map_contains(txt, 'DbStatus') AS status_sent, ts['ModifiedDate'] AS modified_date
        FROM valid WHERE topic IN ('dbo.Orders', 'dbo.Test_Parameters')
        UNION ALL BY NAME
        SELECT 'dbo.Orders' AS topic, order_id AS record_id, location_id, db_status, modified_date
        FROM central_orders
        UNION ALL BY NAME
        SELECT 'dbo.Test_Parameters' AS topic, result_id AS record_id, location_id, db_status,
               modified_date
        FROM central_results
    )
    WINDOW earlier AS (PARTITION BY topic, record_id, location_id ORDER BY seq NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
