-- uses: valued_filings
SELECT * FROM valued_filings WHERE message_id IS NULL
