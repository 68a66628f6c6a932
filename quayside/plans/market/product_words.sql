-- uses: price_tokens
SELECT name, len(tokens) AS size, unnest(tokens) AS word
FROM (SELECT DISTINCT name, tokens FROM price_tokens)
