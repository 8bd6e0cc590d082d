-- uses: valid
WITH faults AS (
    SELECT location_id, num['MachineFID'] AS machine_fid, ts['Timestamp'] AS logged_at
    FROM valid WHERE topic = 'dbo.LogException'
    QUALIFY seq = min(seq) OVER (PARTITION BY record_id, location_id)
), marked AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY location_id, machine_fid ORDER BY logged_at)
              > INTERVAL 300 SECOND AS opens
    FROM faults WHERE machine_fid IS NOT NULL AND logged_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id, machine_fid ORDER BY logged_at)
              AS burst
    FROM marked
)
SELECT location_id, machine_fid, min(logged_at) AS first_fault_at, max(logged_at) AS last_fault_at,
       count(*) AS faults,
       (SELECT min(machine_name) FROM site_machines m
        WHERE m.source_site = n.location_id AND m.id = n.machine_fid) AS machine_name
FROM numbered n GROUP BY location_id, machine_fid, burst
