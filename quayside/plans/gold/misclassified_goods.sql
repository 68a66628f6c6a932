-- uses: shelved_lines
SELECT line_id, id, code_ngp_initial, declared.categorie AS declared_categorie, market_categorie,
       score AS match_score, assessed.categorie IS NOT DISTINCT FROM market_categorie AS corrected
FROM shelved_lines AS l
LEFT JOIN tariff_codes AS declared ON declared.code_ngp = l.code_ngp_initial
LEFT JOIN tariff_codes AS assessed ON assessed.code_ngp = l.code_ngp
WHERE declared.categorie IS DISTINCT FROM market_categorie
