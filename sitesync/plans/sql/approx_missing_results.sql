-- uses: guarded
SELECT DISTINCT source_site, result_id
FROM site_results s
ANTI JOIN guarded g
       ON g.topic = 'dbo.Test_Parameters' AND g.record_id = s.result_id AND g.location_id = s.source_site
WHERE is_sync = 1 AND result_id IS NOT NULL
