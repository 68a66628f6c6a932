-- uses: silver_prices
SELECT *,
       list_sort(list_distinct([lower(run) FOR run IN
           regexp_extract_all(concat(marque, ' ', modele), '[\pL\pN]+')])) AS tokens,
       array_to_string(tokens, ' ') AS name
FROM silver_prices
