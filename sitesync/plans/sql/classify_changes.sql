-- uses: guarded
SELECT seq, topic, record_id, location_id,
       CASE WHEN turn = 1 THEN 'insert'
            WHEN held_status IS NULL OR status_sent AND db_status IS NULL THEN 'reject'
            WHEN takes_effect THEN 'update' ELSE 'skip' END AS action,
       held_status AS status_before
FROM guarded WHERE seq IS NOT NULL
UNION ALL
SELECT seq, topic, record_id, location_id,
       CASE WHEN seq = min(seq) OVER (PARTITION BY topic, record_id, location_id)
            THEN 'insert' ELSE 'update' END,
       NULL
FROM valid WHERE route = 'clinical' AND topic NOT IN ('dbo.Orders', 'dbo.Test_Parameters')
