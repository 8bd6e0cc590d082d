-- uses: messages
SELECT topic, field_name, count(*) FILTER (NOT map_contains(txt, field_name)) AS absent,
       count(*) FILTER (map_contains(txt, field_name) AND txt[field_name] IS NULL) AS json_nulls,
       count(ts[field_name]) AS parsed,
       count(txt[field_name]) - count(ts[field_name]) AS unreadable,
       min(ts[field_name]) AS earliest, max(ts[field_name]) AS latest
FROM messages JOIN (SELECT topic, unnest(time_fields) AS field_name FROM registry) USING (topic)
WHERE txt IS NOT NULL
GROUP BY topic, field_name
