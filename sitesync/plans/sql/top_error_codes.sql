WITH faults AS (
    SELECT 'log' AS origin, source_site, id, upper(trim(error_code, ' ')) AS error_code
    FROM site_log_exceptions
    UNION
    SELECT 'utility', source_site, id, upper(trim(error_code, ' ')) FROM site_utility_exceptions
)
SELECT source_site,
       (row_number() OVER (PARTITION BY source_site ORDER BY count(*) DESC, error_code))::INTEGER AS place,
       error_code, count(*) AS faults, count(*) / sum(count(*)) OVER (PARTITION BY source_site) AS share
FROM faults WHERE id IS NOT NULL AND error_code <> ''
GROUP BY source_site, error_code
QUALIFY place <= 3
