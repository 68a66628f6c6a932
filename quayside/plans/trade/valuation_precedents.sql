-- uses: valued_declarations
SELECT d.id,
       row_number() OVER (PARTITION BY d.id
                          ORDER BY abs(d.poids - p.poids), p.date_depot DESC, p.id)::INT AS place,
       p.id AS precedent_id, p.date_depot AS precedent_date,
       abs(d.poids - p.poids)::DECIMAL(12, 3) AS weight_gap,
       p.valeur * p.mad_rate / p.poids AS mad_per_kg
FROM valued_declarations AS d
JOIN valued_declarations AS p
    ON p.code_ngp = d.code_ngp AND p.pays = d.pays AND p.date_depot < d.date_depot
WHERE d.poids > 0 AND p.poids > 0
    AND p.mad_rate > 0 AND p.valeur > 0 AND p.valeur = p.valeur_initiale
QUALIFY place <= 3
