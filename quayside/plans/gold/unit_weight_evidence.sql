-- uses: stg_declarations
WITH shipments AS (
    SELECT code_ngp, poids::DOUBLE / sum(quantite) AS kg
    FROM declared_goods JOIN stg_declarations USING (id)
    WHERE poids > 0
    GROUP BY id, code_ngp, poids
    HAVING count(*) FILTER (quantite > 0) = count(*)
)
SELECT code_ngp, count(*) AS n_declarations, quantile_cont(kg, 0.25) AS q1_kg,
       median(kg) AS median_kg, quantile_cont(kg, 0.75) AS q3_kg, unit_kg
FROM shipments LEFT JOIN tariff_codes USING (code_ngp)
GROUP BY code_ngp, unit_kg
