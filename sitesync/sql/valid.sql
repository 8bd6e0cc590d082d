-- uses: messages
-- The messages with an id and a site number other than 0.
SELECT * FROM messages WHERE record_id IS NOT NULL AND location_id <> 0
