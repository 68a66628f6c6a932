-- uses: silver_declarations
SELECT date_trunc('month', date_depot)::DATE AS filing_month, devise,
       count(*) AS n_declarations,
       sum(valeur)::DECIMAL(22, 2) AS valeur_sum,
       sum(poids)::DECIMAL(22, 3) AS poids_sum
FROM silver_declarations
GROUP BY ALL
