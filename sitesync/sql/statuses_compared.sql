-- uses: site_rows, winners
-- Each order's and result's highest sendable status at its site, beside the centre's.
SELECT topic, record_id, location_id, site_status, w.db_status AS centre_status,
       w.turn IS NOT NULL AS at_centre
FROM (
    SELECT topic, record_id, location_id, max(db_status) AS site_status
    FROM site_rows
    WHERE topic IN ('dbo.Orders', 'dbo.Test_Parameters') AND resent AND record_id IS NOT NULL
      AND location_id <> 0
    GROUP BY ALL
)
FULL JOIN winners w USING (topic, record_id, location_id)
