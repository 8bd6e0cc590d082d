WITH names AS (
    SELECT dob, regexp_replace(trim(lower(patient_name), ' '), ' +', ' ', 'g') AS cleaned,
           count(DISTINCT (source_site, patient_master_id)) AS records
    FROM site_patients
    WHERE patient_master_id IS NOT NULL AND dob <> '' AND cleaned NOT IN ('', 'unknown')
    GROUP BY ALL
), pairs AS (
    -- levenshtein counts bytes, so each pair's letters are first replaced by one-byte stand-ins.
    SELECT dob, a.cleaned AS name_a, b.cleaned AS name_b, a.records AS records_a,
           b.records AS records_b,
           array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS plain
    FROM names a JOIN names b USING (dob) WHERE a.cleaned < b.cleaned
)
SELECT dob, name_a, name_b,
       levenshtein(translate(name_a, letters, plain), translate(name_b, letters, plain))::INTEGER
           AS distance,
       records_a, records_b
FROM pairs WHERE distance <= 2
