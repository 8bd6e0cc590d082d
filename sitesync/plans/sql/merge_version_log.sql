-- uses: installations
SELECT record_id AS id, txt['InstallationVersionNumber'] AS installation_version_number,
       txt['InstallationSystemName'] AS installation_system_name, txt['UserName'] AS user_name,
       txt['InstrumentName'] AS instrument_name, txt['LocationName'] AS location_name,
       site AS center_id, ts['LogDate'] AS log_date, txt['BuildVersion'] AS build_version,
       txt['BuildDate'] AS build_date, 1 AS is_sync, seq
FROM installations
