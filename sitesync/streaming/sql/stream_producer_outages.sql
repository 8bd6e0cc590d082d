-- uses: beats
SELECT *, (epoch_us(coalesce(next_beat, '2025-03-10 12:00:00')) - epoch_us(last_beat)) / 1e6
          AS silent_seconds
FROM (
    SELECT producer_id, sent_at AS last_beat,
           lead(sent_at) OVER (PARTITION BY producer_id ORDER BY sent_at) AS next_beat
    FROM (SELECT DISTINCT producer_id, sent_at FROM beats)
)
WHERE silent_seconds > 60
