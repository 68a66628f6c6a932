-- uses: silver_declarations
SELECT id, 'date_depot' AS column_name, 'malformed_date' AS reason, b.date_depot AS raw_text,
       NULL::DOUBLE AS raw_number
FROM declarations AS b JOIN silver_declarations AS s USING (id)
WHERE s.date_depot IS NULL
UNION ALL
SELECT id, name, CASE WHEN typed IS NULL THEN 'overflow' ELSE 'rounded_to_zero' END, NULL, raw
FROM (SELECT id,
             unnest(['valeur_initiale', 'valeur', 'poids', 'poids_initial']) AS name,
             unnest([b.valeur_initiale, b.valeur, b.poids, b.poids_initial]) AS raw,
             unnest([s.valeur_initiale, s.valeur, s.poids, s.poids_initial]) AS typed
      FROM declarations AS b JOIN silver_declarations AS s USING (id))
WHERE typed IS NULL OR (typed = 0 AND raw <> 0)
