-- uses: latest
WITH runs AS (
    SELECT record_id AS qc_id, location_id AS source_site, num['MachineFid'] AS machine_fid,
           txt['Parameter'] AS parameter_code, txt['ControlLevel'] AS control_level,
           try_strptime(txt['DateTimeofResult'], '%Y%m%d%H%M%S') AS run_at,
           regexp_extract(txt['ReferenceRange'], '(-?[0-9.]+)-(.*)', ['low', 'high']) AS limits,
           try_cast(txt['ResultValue'] AS DOUBLE)
               NOT BETWEEN try_cast(limits['low'] AS DOUBLE) AND try_cast(limits['high'] AS DOUBLE) AS failed
    FROM latest
    WHERE topic = 'dbo.QCIntegrationTable' AND txt['ControlLevel'] IS NOT NULL
      AND regexp_full_match(txt['DateTimeofResult'], '[0-9]{14}')
      AND regexp_full_match(txt['ResultValue'], ' *-?[0-9]{1,9}(\.[0-9]{1,6})? *')
      AND regexp_full_match(txt['ReferenceRange'],
                            ' *-?[0-9]{1,9}(\.[0-9]{1,6})?--?[0-9]{1,9}(\.[0-9]{1,6})? *')
), in_force AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS row_no FROM site_results)
    JOIN runs USING (source_site, machine_fid, parameter_code)
    WHERE run_at <= result_received_date
    QUALIFY row_number() OVER (PARTITION BY row_no, control_level ORDER BY run_at DESC, qc_id DESC) = 1
)
SELECT source_site, result_id, machine_fid, parameter_code, result_text, result_received_date,
       qc_id, run_at AS failed_at
FROM in_force WHERE failed
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY run_at DESC, qc_id DESC) = 1
