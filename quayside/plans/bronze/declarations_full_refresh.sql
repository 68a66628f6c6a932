-- uses: typed_filings
SELECT * EXCLUDE (message_id, sent_at, received_at)
FROM declaration_feed
WHERE message_id IN (SELECT message_id FROM typed_filings WHERE valid)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1
