-- uses: guarded
-- The last version of each order and result that took effect.
SELECT * FROM guarded WHERE takes_effect
QUALIFY turn = max(turn) OVER (PARTITION BY topic, record_id, location_id)
