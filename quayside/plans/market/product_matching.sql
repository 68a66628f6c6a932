-- uses: line_scores
SELECT line_id, id, min(name) AS product_tokens, max(score) AS match_score, count(name) AS n_best
FROM declared_goods
LEFT JOIN (SELECT * FROM line_scores QUALIFY score = max(score) OVER (PARTITION BY line_id))
    USING (line_id)
GROUP BY ALL
