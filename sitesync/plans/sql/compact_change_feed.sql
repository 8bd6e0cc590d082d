-- uses: latest, installations, mappings
SELECT seq, topic, payload FROM latest
WHERE topic NOT IN ('dbo.Orders', 'dbo.Test_Parameters', 'dbo.MachineMapping')
UNION ALL
SELECT seq, topic, payload FROM installations
UNION ALL
SELECT seq, topic, payload FROM mappings WHERE applied
WINDOW same_key AS (PARTITION BY machine_fid, test_param_fid, location_id)
QUALIFY seq IN (min(seq) OVER same_key, max(seq) OVER same_key)
UNION ALL
SELECT seq, topic, payload
FROM (
    SELECT *, first_value(db_status) OVER (PARTITION BY topic, record_id, location_id ORDER BY seq)
              IS NOT NULL AS can_rise
    FROM valid WHERE topic IN ('dbo.Orders', 'dbo.Test_Parameters')
)
QUALIFY row_number() OVER (PARTITION BY topic, record_id, location_id
                           ORDER BY CASE WHEN can_rise THEN db_status END DESC NULLS LAST, seq) = 1
