-- uses: valid, mappings
SELECT r.seq, r.record_id AS result_id, r.location_id, r.num['MachineFID'] AS machine_fid,
       r.txt['ParameterCode'] AS parameter_code, m.seq AS mapping_seq,
       m.txt['Expression'] AS expression, try_cast(m.num['DecimalPlaces'] AS INTEGER) AS decimal_places
FROM valid r
LEFT JOIN mappings m ON m.applied AND m.seq < r.seq AND m.location_id = r.location_id
                    AND m.machine_fid = r.num['MachineFID'] AND m.txt['test'] = r.txt['ParameterCode']
WHERE r.topic = 'dbo.Test_Parameters' AND r.num['MachineFID'] IS NOT NULL
  AND r.txt['ParameterCode'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY m.seq DESC) = 1
