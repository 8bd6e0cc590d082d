WITH filled(table_name, counts) AS (
    SELECT 'site_patients', to_json(t) FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_patients) t
    UNION ALL SELECT 'site_orders', to_json(t)
    FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_orders) t
    UNION ALL SELECT 'site_results', to_json(t)
    FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_results) t
    UNION ALL SELECT 'site_utility_exceptions', to_json(t)
    FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_utility_exceptions) t
    UNION ALL SELECT 'site_log_exceptions', to_json(t)
    FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_log_exceptions) t
    UNION ALL SELECT 'site_machines', to_json(t)
    FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_machines) t
    UNION ALL SELECT 'site_locations', to_json(t)
    FROM (SELECT count(*) n, count(COLUMNS(*)) FROM site_locations) t
)
SELECT table_name, column_name, ordinal_position AS ordinal, (counts ->> 'n')::BIGINT AS row_count,
       row_count - (counts ->> column_name)::BIGINT AS null_count
FROM filled JOIN information_schema.columns USING (table_name)
