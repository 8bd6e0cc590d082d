-- uses: beats
WITH seen AS (
    SELECT producer_id, sweep_at, arg_max(sent_at, seq) AS last_heartbeat,
           (last_heartbeat >= sweep_at - INTERVAL 60 SECOND)::INTEGER AS status
    FROM beats
    JOIN generate_series(TIMESTAMP '2025-03-10 11:01:00', TIMESTAMP '2025-03-10 12:00:00',
                         INTERVAL 1 MINUTE) AS sweeps(sweep_at) ON arrived_at <= sweep_at
    GROUP BY producer_id, sweep_at
)
SELECT producer_id, sweep_at, status, last_heartbeat FROM seen
QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY producer_id ORDER BY sweep_at)
