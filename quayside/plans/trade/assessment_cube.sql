-- uses: stg_declarations
SELECT grouping(filing_year, famille, pays)::INTEGER AS level_id, filing_year, famille, pays,
       count(*) AS n_declarations,
       count(*) FILTER (valeur > valeur_initiale) AS n_raised,
       count(*) FILTER (valeur < valeur_initiale) AS n_lowered,
       count(*) FILTER (code_ngp <> code_ngp_initial) AS n_reclassified,
       count(*) FILTER (abs(poids - poids_initial) * 50 > poids_initial) AS n_weight_gap
FROM (SELECT *, year(date_depot)::INTEGER AS filing_year
      FROM stg_declarations LEFT JOIN tariff_codes USING (code_ngp))
GROUP BY CUBE (filing_year, famille, pays)
HAVING count(*) > 0
