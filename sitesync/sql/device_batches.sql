-- uses: messages
-- The device messages in batches of 200; a batch is void if it holds an invalid message.
SELECT *, bool_or(invalid) OVER (PARTITION BY batch_no) AS void
FROM (
    SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 200 + 1 AS batch_no,
           topic = 'dbo.MachineMapping' AS is_mapping,
           (is_mapping OR topic = 'dbo.AppVersionLog') AND num['IsSync'] IS DISTINCT FROM 0
               OR is_mapping AND num['IsDeleted'] IS NOT DISTINCT FROM 1 AS skipped,
           record_id IS NULL OR site IS NULL OR is_mapping AND NOT skipped
               AND (num['MachineFId'] IS NULL OR num['TestParamFID'] IS NULL) AS invalid
    FROM messages WHERE route = 'device'
)
