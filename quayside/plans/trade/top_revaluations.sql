-- uses: stg_declarations
SELECT date_trunc('month', date_depot)::DATE AS filing_month, devise,
       row_number() OVER (PARTITION BY filing_month, devise
                          ORDER BY valeur - valeur_initiale DESC, id)::INTEGER AS place,
       id, code_ngp, pays, valeur - valeur_initiale AS uplift
FROM stg_declarations
WHERE date_depot IS NOT NULL AND valeur > valeur_initiale
QUALIFY place <= 10
