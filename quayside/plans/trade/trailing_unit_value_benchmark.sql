-- uses: stg_declarations
SELECT d.id, count(p.id) AS n_prior,
       sum(p.valeur)::DOUBLE / sum(p.poids)::DOUBLE AS benchmark_per_kg,
       CASE WHEN d.valeur_initiale > 0 AND d.poids > 0
            THEN d.valeur_initiale::DOUBLE / d.poids::DOUBLE / benchmark_per_kg END AS ratio
FROM stg_declarations AS d
LEFT JOIN (SELECT * FROM stg_declarations WHERE valeur > 0 AND poids > 0) AS p
    ON p.code_ngp = d.code_ngp AND p.pays = d.pays AND p.devise = d.devise
    AND p.date_depot BETWEEN d.date_depot - 90 AND d.date_depot - 1
GROUP BY d.id, d.valeur_initiale, d.poids
