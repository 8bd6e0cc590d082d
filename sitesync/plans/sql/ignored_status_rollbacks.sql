-- uses: winners
SELECT topic, record_id, location_id, w.db_status AS centre_status, g.db_status AS site_status,
       g.modified_date AS rolled_back_at, g.seq
FROM winners w JOIN guarded g USING (topic, record_id, location_id)
WHERE g.modified_date > w.modified_date
QUALIFY row_number() OVER (PARTITION BY topic, record_id, location_id
                           ORDER BY g.modified_date DESC, g.seq DESC NULLS LAST) = 1
    AND g.db_status < w.db_status
