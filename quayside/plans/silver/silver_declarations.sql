-- uses: typed_filings
SELECT * EXCLUDE (message_id, sent_at, received_at, valid)
FROM typed_filings
WHERE message_id IS NULL
