-- uses: typed_filings
SELECT id, message_id, sent_at AS valid_from,
       lead(sent_at) OVER (PARTITION BY id ORDER BY sent_at NULLS FIRST, message_id) AS valid_to,
       * EXCLUDE (id, message_id, sent_at, received_at, valid)
FROM typed_filings
WHERE valid OR message_id IS NULL
QUALIFY count(message_id) OVER (PARTITION BY id) > 0
