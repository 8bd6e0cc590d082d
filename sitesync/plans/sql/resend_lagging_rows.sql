-- uses: statuses_compared
SELECT topic, record_id, location_id, site_status, centre_status
FROM statuses_compared WHERE NOT at_centre OR site_status > centre_status
