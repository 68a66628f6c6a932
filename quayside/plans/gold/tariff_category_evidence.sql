-- uses: shelved_lines
SELECT code_ngp, categorie, market_categorie,
       (sum(count(*)) OVER (PARTITION BY code_ngp))::BIGINT AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY code_ngp) AS share
FROM shelved_lines LEFT JOIN tariff_codes USING (code_ngp)
GROUP BY code_ngp, categorie, market_categorie
QUALIFY row_number() OVER (PARTITION BY code_ngp ORDER BY count(*) DESC, market_categorie) = 1
