-- uses: silver_prices
SELECT marque, brand_key,
       first_value(marque) OVER (PARTITION BY brand_key ORDER BY n_rows DESC, marque) AS canonical,
       n_rows
FROM (SELECT marque, lower(regexp_replace(marque, '[^\pL\pN]', '', 'g')) AS brand_key,
             count(*) AS n_rows
      FROM silver_prices GROUP BY ALL)
WHERE brand_key <> ''
