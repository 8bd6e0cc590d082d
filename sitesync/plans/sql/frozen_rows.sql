-- uses: guarded
SELECT topic, record_id, location_id, min(seq) FILTER (turn = 1) AS frozen_seq,
       count(*) FILTER (turn > 1) AS blocked_messages,
       max(db_status) FILTER (turn > 1) AS highest_blocked_status
FROM guarded GROUP BY ALL HAVING bool_or(turn = 1 AND db_status IS NULL)
