-- uses: beats
SELECT producer_id, count(*) AS beats, min(ahead) AS min_offset,
       list_sort(list(ahead))[(count(*) + 1) // 2] AS median_offset, max(ahead) AS max_offset,
       count(*) FILTER (sent_at < before) AS backward_steps, abs(median_offset) > 60 AS misleading
FROM (
    SELECT *, (epoch_us(sent_at) - epoch_us(arrived_at)) / 1e6 AS ahead,
           lag(sent_at) OVER (PARTITION BY producer_id ORDER BY seq) AS before
    FROM beats
)
GROUP BY producer_id
