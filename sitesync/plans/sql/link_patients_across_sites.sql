WITH RECURSIVE registered AS (
    SELECT DISTINCT [source_site, patient_master_id] AS registration,
           nullif(upper(trim(patient_id, ' ')), '') AS card, nullif(dob, '') AS dob,
           nullif(nullif(regexp_replace(trim(lower(patient_name), ' '), ' +', ' ', 'g'), ''), 'unknown')
               AS cleaned
    FROM site_patients WHERE patient_master_id IS NOT NULL
), links(registration, other) AS (
    SELECT a.registration, b.registration FROM registered a JOIN registered b USING (card)
    UNION
    SELECT a.registration, b.registration FROM registered a JOIN registered b USING (cleaned, dob)
), reachable(registration, other) AS (
    SELECT registration, registration FROM registered
    UNION
    SELECT r.registration, l.other FROM reachable r JOIN links l ON l.registration = r.other
)
SELECT registration[1] AS source_site, registration[2] AS patient_master_id,
       min(other)[1] AS person_site, min(other)[2] AS person_master_id, count(*) AS registrations
FROM reachable GROUP BY registration
