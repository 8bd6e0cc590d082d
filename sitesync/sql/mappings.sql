-- uses: messages
-- The mapping messages that have all their keys, and whether the centre applies them.
SELECT *, num['MachineFId'] AS machine_fid, num['TestParamFID'] AS test_param_fid,
       coalesce(num['IsSync'] = 0, false) AND num['IsDeleted'] IS DISTINCT FROM 1 AS applied
FROM messages
WHERE topic = 'dbo.MachineMapping' AND record_id IS NOT NULL AND location_id IS NOT NULL
  AND num['MachineFId'] IS NOT NULL AND num['TestParamFID'] IS NOT NULL
