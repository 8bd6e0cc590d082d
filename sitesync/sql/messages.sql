-- uses: registry, payloads
-- Every change message with its id and site. txt is null if it is malformed, route if unregistered.
SELECT f.seq, f.topic, f.source_site, f.arrived_at, f.payload, r.route, p.txt, p.num, p.ts,
       p.num[r.id_field] AS record_id,
       CASE WHEN r.site_field <> 'CenterId' THEN p.num[r.site_field] END AS location_id,
       CASE WHEN r.site_field = 'CenterId' THEN p.txt['CenterId']
            ELSE p.num[r.site_field]::VARCHAR END AS site,
       try_cast(p.num['DbStatus'] AS INTEGER) AS db_status
FROM change_feed f
LEFT JOIN registry r USING (topic)
LEFT JOIN payloads p ON p.feed = 'change' AND p.seq = f.seq
