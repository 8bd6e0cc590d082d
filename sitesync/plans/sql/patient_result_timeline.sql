WITH cards AS (
    SELECT source_site, patient_master_id, upper(trim(patient_id, ' ')) AS card FROM site_patients
    QUALIFY row_number() OVER (PARTITION BY source_site, patient_master_id
                               ORDER BY modified_date DESC, patient_id DESC) = 1
), results AS (
    SELECT * FROM site_results WHERE result_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_site, result_id
        ORDER BY modified_date DESC, db_status DESC, result_text DESC, result_received_date DESC,
                 parameter_code DESC, patient_master_id DESC) = 1
), points AS (
    SELECT source_site, result_id, card, parameter_code, result_received_date,
           try_cast(result_text AS DOUBLE) AS result_value
    FROM results JOIN cards USING (source_site, patient_master_id)
    WHERE card <> '' AND db_status BETWEEN 3 AND 6
      AND parameter_code IS NOT NULL AND result_received_date IS NOT NULL
      AND regexp_full_match(result_text, ' *-?[0-9]{1,15}(\.[0-9]+)? *')
)
SELECT *, row_number() OVER series AS position,
       lag(source_site) OVER series AS previous_source_site,
       lag(result_id) OVER series AS previous_result_id,
       lag(result_received_date) OVER series AS previous_result_received_date,
       lag(result_value) OVER series AS previous_result_value
FROM points
WINDOW series AS (PARTITION BY card, parameter_code ORDER BY result_received_date, source_site, result_id)
