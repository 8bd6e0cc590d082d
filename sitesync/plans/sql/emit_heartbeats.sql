-- uses: last_beats
SELECT producer_id, producer_name, location_id,
       unnest(range(TIMESTAMP '2025-03-10 12:00:00', TIMESTAMP '2025-03-10 12:10:00',
                    INTERVAL 30 SECOND)) AS sent_at
FROM last_beats
