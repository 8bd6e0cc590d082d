-- uses: messages
SELECT seq, topic, txt['ResultID'] AS result_id, txt['DbStatus'] AS db_status,
       txt['Result'] AS result_text
FROM messages WHERE route = 'clinical' AND txt IS NOT NULL
