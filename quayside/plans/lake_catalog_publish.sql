-- uses: stg_declarations, stg_market_prices
WITH described(view_name, columns) AS (
    VALUES ('stg_declarations', ['id', 'date_depot', 'valeur_initiale', 'valeur', 'poids',
                                 'poids_initial', 'code_ngp', 'code_ngp_initial', 'pays', 'devise']),
           ('stg_market_prices', ['marque', 'modele', 'prix', 'devise', 'url', 'date_scraping',
                                  'categorie'])
), listed AS (
    SELECT view_name, unnest(columns) AS column_name, unnest(range(1, len(columns) + 1)) AS place
    FROM described
), staged AS (
    SELECT 'stg_declarations' AS view_name, date_depot AS dated,
           [id::VARCHAR, date_depot::VARCHAR, valeur_initiale::VARCHAR, valeur::VARCHAR,
            poids::VARCHAR, poids_initial::VARCHAR, code_ngp, code_ngp_initial, pays, devise] AS cells
    FROM stg_declarations
    UNION ALL
    SELECT 'stg_market_prices', date_scraping,
           [marque, modele, prix::VARCHAR, devise, url, date_scraping::VARCHAR, categorie]
    FROM stg_market_prices
)
SELECT l.lake_name, l.view_name, l.column_name,
       count(s.view_name) AS n_rows,
       count(s.view_name) - count(s.cells[l.place]) AS n_nulls,
       count(DISTINCT s.cells[l.place]) AS n_distinct
FROM (SELECT *, unnest(['recent', 'archive']) AS lake_name FROM listed) AS l
LEFT JOIN staged AS s ON s.view_name = l.view_name
    AND l.lake_name = CASE WHEN s.dated >= DATE '2026-01-01' THEN 'recent' ELSE 'archive' END
GROUP BY l.lake_name, l.view_name, l.column_name
