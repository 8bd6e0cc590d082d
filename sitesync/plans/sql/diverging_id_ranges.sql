-- uses: statuses_compared
SELECT topic, location_id, record_id & -256 AS first_id, record_id | 255 AS last_id,
       count(site_status) AS site_rows, count(*) FILTER (at_centre) AS centre_rows
FROM statuses_compared
GROUP BY ALL HAVING bool_or(NOT coalesce(site_status = centre_status, false))
