-- uses: silver_prices
SELECT CASE WHEN regexp_matches(modele, '[\pL\pN]')
            THEN lower(regexp_replace(concat(marque, modele), '[^\pL\pN]', '', 'g'))
       END AS product_key,
       nullif(lower(regexp_replace(categorie, '[^\pL\pN]', '', 'g')), '') AS categorie_key,
       marque, modele, categorie, url, date_scraping, prix, devise
FROM silver_prices
