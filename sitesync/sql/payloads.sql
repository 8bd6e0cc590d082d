-- Every payload of either feed that is a JSON object, with its fields by name in three readings:
-- txt as text, num as an integer and ts as a time.
SELECT feed, seq,
       map(names, list_transform(items, lambda item: item ->> '$')) AS txt,
       map(names, list_transform(items, lambda item: CASE
           WHEN json_type(item) = 'BOOLEAN' THEN (item::VARCHAR = 'true')::BIGINT
           WHEN regexp_full_match(item ->> '$', '-?[0-9]+') THEN try_cast(item ->> '$' AS BIGINT)
       END)) AS num,
       map(names, list_transform(items, lambda item: CASE
           WHEN (item ->> '$') >= '0001' AND regexp_full_match(item ->> '$', '\d{4}-\d\d-\d\d'
               || '([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?')
           THEN try_cast(regexp_replace(item ->> '$', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
       END)) AS ts
FROM (
    SELECT feed, seq, json_keys(body) AS names, json_extract(body, '$.*') AS items
    FROM (
        SELECT feed, seq, CASE WHEN json_valid(payload) THEN payload END AS body
        FROM (SELECT 'change' AS feed, seq, payload FROM change_feed
              UNION ALL SELECT 'heartbeat', seq, payload FROM heartbeat_feed)
    )
    WHERE json_type(body) = 'OBJECT'
)
