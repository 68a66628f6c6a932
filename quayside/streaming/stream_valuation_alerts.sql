-- uses: valued_filings
SELECT message_id, id, prix_reference, ratio, classe
FROM valued_filings
WHERE message_id IS NOT NULL AND classe <> 'NORMAL'
