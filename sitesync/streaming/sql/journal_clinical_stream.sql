-- uses: guarded
SELECT m.seq, m.topic, CASE
           WHEN m.txt IS NULL THEN 'malformed_json'
           WHEN coalesce(m.location_id, 0) = 0 THEN 'missing_location'
           WHEN m.record_id IS NULL THEN 'missing_key'
           WHEN coalesce(g.turn = 1, m.seq = min(m.seq) OVER same_row) THEN 'insert'
           WHEN g.seq IS NULL OR g.takes_effect THEN 'update'
           WHEN g.held_status IS NULL OR g.status_sent AND g.db_status IS NULL THEN 'null_status'
           ELSE 'skip'
       END AS outcome,
       m.txt['ResultID'] AS result_id, m.txt['DbStatus'] AS db_status, m.txt['Result'] AS result_text
FROM messages m LEFT JOIN guarded g ON g.seq = m.seq
WHERE m.route = 'clinical'
WINDOW same_row AS (PARTITION BY m.topic, m.record_id, m.location_id)
