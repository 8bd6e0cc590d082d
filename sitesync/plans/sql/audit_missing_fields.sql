-- uses: messages
SELECT * FROM (
    SELECT seq, topic,
           CASE WHEN map_contains(txt, 'ResultID') THEN txt['ResultID']
                WHEN map_contains(txt, 'OrderID') THEN txt['OrderID'] ELSE 'N/A' END AS record_id,
           list_filter(['Result', 'ResultReceivedDate', 'CreatedDate'],
                       lambda field: coalesce(txt[field], '') IN ('', 'null')) AS missing_fields
    FROM messages WHERE route = 'clinical' AND txt IS NOT NULL
) WHERE len(missing_fields) > 0
