SELECT doc_id,
       first_value(doc_id) OVER by_merit AS keep_id,
       count(*) OVER (PARTITION BY compared) AS group_size,
       row_number() OVER by_merit = 1 AS kept,
       sha256(compared) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared
    FROM documents
)
WINDOW by_merit AS (PARTITION BY compared ORDER BY code_points DESC, doc_id NULLS LAST)
