-- uses: mappings
SELECT first_value(record_id) OVER so_far AS id, machine_fid,
       num['ConfigMachineDataFID'] AS config_machine_data_fid, num['ParameterFId'] AS parameter_fid,
       txt['pFrom'] AS p_from, txt['pTo'] AS p_to, test_param_fid, txt['Expression'] AS expression,
       try_cast(num['DecimalPlaces'] AS INTEGER) AS decimal_places, txt['CheckField'] AS check_field,
       txt['test'] AS test, txt['postfix'] AS postfix, txt['SampleType'] AS sample_type,
       try_cast(num['IsDeleted'] AS INTEGER) AS is_deleted,
       first_value(ts['CreateDate']) OVER so_far AS create_date, ts['ModifiedDate'] AS modified_date,
       num['TestFID'] AS test_fid, location_id, 0 AS is_sync
FROM mappings WHERE applied
WINDOW so_far AS (PARTITION BY machine_fid, test_param_fid, location_id ORDER BY seq)
QUALIFY lead(seq) OVER so_far IS NULL
