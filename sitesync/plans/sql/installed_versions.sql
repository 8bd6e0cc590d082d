-- uses: installations
SELECT center_id, system_name, version_number, log_date, parts < max(parts) OVER () AS outdated
FROM (
    SELECT site AS center_id, txt['InstallationSystemName'] AS system_name,
           txt['InstallationVersionNumber'] AS version_number, ts['LogDate'] AS log_date,
           CASE WHEN regexp_full_match(version_number, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}')
                THEN string_split(version_number, '.')::INTEGER[] END AS parts
    FROM installations WHERE system_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY center_id, system_name
                               ORDER BY log_date DESC NULLS LAST, record_id DESC) = 1
)
