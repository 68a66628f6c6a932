-- uses: typed_filings
SELECT * EXCLUDE (message_id, sent_at, received_at, valid), message_id
FROM typed_filings
WHERE valid OR message_id IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
