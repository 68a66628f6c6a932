-- uses: line_scores, declarations_in_mad
WITH products AS (
    SELECT name, median((prix * 100)::BIGINT) / 100 AS prix_reference
    FROM price_tokens WHERE prix > 0 AND devise = 'MAD' GROUP BY ALL
), best AS (
    SELECT * FROM line_scores JOIN products USING (name)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY score DESC, prix_reference) = 1
)
SELECT line_id, score AS match_score, prix_reference,
       CASE WHEN montant > 0 AND isfinite(montant) AND mad_rate > 0 AND quantite > 0
            THEN montant * mad_rate / quantite / prix_reference END AS ratio,
       CASE WHEN ratio < 0.8 THEN 'MINORE'
            WHEN ratio > 1.2 THEN 'MAJORE'
            WHEN ratio IS NOT NULL THEN 'NORMAL' END AS classe
FROM declared_goods LEFT JOIN best USING (line_id) LEFT JOIN declarations_in_mad USING (id)
