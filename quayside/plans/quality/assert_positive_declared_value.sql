-- uses: silver_declarations
SELECT id, b.valeur_initiale AS bronze_value, s.valeur_initiale,
       CASE WHEN s.valeur_initiale IS NULL THEN 'missing' ELSE 'not_positive' END AS reason
FROM declarations AS b JOIN silver_declarations AS s USING (id)
WHERE s.valeur_initiale IS NULL OR s.valeur_initiale <= 0
