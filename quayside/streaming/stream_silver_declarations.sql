-- uses: typed_filings
SELECT * EXCLUDE (received_at, valid) FROM typed_filings WHERE valid AND message_id IS NOT NULL
