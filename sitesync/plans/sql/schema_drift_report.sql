-- uses: messages
SELECT topic, source_site, field_name,
       CASE WHEN list_contains(fields, field_name) THEN 'absent'
            WHEN regexp_full_match(field_name, '\w+')
             AND list_contains(list_transform(fields, lambda field: lower(field)), lower(field_name))
            THEN 'wrong_case' ELSE 'extra' END AS drift,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (
    SELECT *, unnest(list_distinct(fields || map_keys(txt))) AS field_name
    FROM messages JOIN registry USING (topic) WHERE txt IS NOT NULL
)
WHERE list_contains(fields, field_name) <> map_contains(txt, field_name)
GROUP BY ALL
