-- uses: product_words
-- Every goods line with every product that is similar enough to be its match.
WITH lines AS (
    SELECT line_id,
           list_distinct([lower(run) FOR run IN
               regexp_extract_all(designation, '[\pL\pN]+')]) AS tokens
    FROM declared_goods
)
SELECT line_id, name, count(*) / (l.size + p.size - count(*)) AS score
FROM (SELECT line_id, len(tokens) AS size, unnest(tokens) AS word FROM lines) AS l
JOIN product_words AS p USING (word)
GROUP BY line_id, name, l.size, p.size
HAVING score >= 0.6
