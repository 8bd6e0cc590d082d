-- The rows of all site tables, and whether an incremental cycle (due) or a resync sends them.
SELECT *, coalesce(db_status BETWEEN 1 AND 5, false) AS sendable,
       coalesce(is_sync = 0 AND sendable AND (NOT looks_back OR created_at >= '2025-03-07'), false) AS due,
       coalesce(is_sync, 0) IN (0, 1) AND sendable AS resent
FROM (
    SELECT 'site_patients', 'dbo.Patient_Details', true, source_site, patient_master_id,
           location_id, create_date, modified_date, is_sync, 1 FROM site_patients
    UNION ALL SELECT 'site_orders', 'dbo.Orders', true, source_site, order_id,
           location_id, created_date, modified_date, is_sync, db_status FROM site_orders
    UNION ALL SELECT 'site_results', 'dbo.Test_Parameters', true, source_site, result_id,
           location_id, created_date, modified_date, is_sync, db_status FROM site_results
    UNION ALL SELECT 'site_utility_exceptions', 'dbo.UtilityException', true, source_site, id,
           location_id, logged_at, modified_date, is_sync, 1 FROM site_utility_exceptions
    UNION ALL SELECT 'site_log_exceptions', 'dbo.LogException', false, source_site, id,
           location_id, logged_at, modified_date, is_sync, 1 FROM site_log_exceptions
    UNION ALL SELECT 'site_machines', 'dbo.Machine', false, source_site, id,
           location_id, create_date, modified_date, is_sync, 1 FROM site_machines
    UNION ALL SELECT 'site_locations', 'dbo.LocationMaster', false, source_site, location_id,
           location_id, create_date, modified_date, is_sync, 1 FROM site_locations
) AS pooled(table_name, topic, looks_back, source_site, record_id, location_id, created_at,
            modified_date, is_sync, db_status)
