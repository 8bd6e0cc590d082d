-- uses: messages
SELECT seq, field_name, txt[field_name] AS field_value, txt IS NULL AS malformed
FROM (
    SELECT *, unnest(CASE WHEN cardinality(txt) > 0 THEN map_keys(txt) ELSE [NULL] END) AS field_name
    FROM messages WHERE topic = 'dbo.Orders'
)
