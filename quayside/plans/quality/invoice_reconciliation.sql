-- uses: stg_declarations
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY id, designation, quantite, amount) > 1 AS repeated
    FROM (SELECT *, try_cast(montant::VARCHAR AS DECIMAL(12, 2)) AS amount FROM declared_goods)
)
SELECT id, count(*) AS n_lines, count(*) FILTER (repeated) AS n_repeated,
       sum(amount)::DECIMAL(22, 2) AS lines_total, valeur_initiale,
       CASE WHEN count(*) FILTER (amount > 0) < n_lines OR valeur_initiale IS NULL THEN 'UNREADABLE'
            WHEN 100 * abs(lines_total - valeur_initiale) <= valeur_initiale THEN 'AGREES'
            WHEN 100 * abs(sum(amount) FILTER (NOT repeated) - valeur_initiale) <= valeur_initiale
                THEN 'KEYED_TWICE'
            WHEN lines_total > valeur_initiale THEN 'LINES_ABOVE'
            ELSE 'LINES_BELOW' END AS verdict
FROM lines JOIN stg_declarations USING (id)
GROUP BY id, valeur_initiale
