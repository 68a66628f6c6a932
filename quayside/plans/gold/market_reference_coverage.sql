-- uses: valued_declarations
SELECT famille,
       CASE WHEN famille IS NULL THEN 'UNKNOWN_CODE'
            WHEN categorie IS NULL THEN 'NO_CATEGORY'
            WHEN (unit_kg > 0) IS NOT TRUE THEN 'NO_UNIT_WEIGHT'
            WHEN prix_reference IS NULL THEN 'NO_PRICES'
            WHEN date_depot IS NULL THEN 'BAD_DATE'
            WHEN (mad_rate > 0) IS NOT TRUE THEN 'NO_RATE'
            WHEN (valeur_initiale > 0 AND poids > 0) IS NOT TRUE THEN 'BAD_AMOUNT'
            ELSE 'VALUED' END AS reason,
       count(*) AS n_declarations, count(DISTINCT code_ngp) AS n_codes
FROM valued_declarations
GROUP BY ALL
