-- uses: messages
-- The last unsynced version-log message per id and centre code.
SELECT * FROM messages
WHERE topic = 'dbo.AppVersionLog' AND record_id IS NOT NULL AND site IS NOT NULL AND num['IsSync'] = 0
QUALIFY seq = max(seq) OVER (PARTITION BY record_id, site)
