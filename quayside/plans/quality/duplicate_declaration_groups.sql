-- uses: silver_declarations
SELECT id,
       min(id) OVER copies AS first_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY id) AS copy_no
FROM silver_declarations
WINDOW copies AS (PARTITION BY date_depot, valeur_initiale, valeur, poids, poids_initial,
                               code_ngp, code_ngp_initial, pays, devise)
QUALIFY group_size > 1
