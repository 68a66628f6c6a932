-- uses: product_words
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS pair_score
FROM product_words AS a JOIN product_words AS b ON a.word = b.word AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING pair_score >= 0.75
