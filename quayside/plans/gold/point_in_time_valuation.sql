-- uses: valued_declarations
WITH known AS (
    SELECT d.categorie, date_depot, count(*) AS n, median(cents) / 100 AS recent
    FROM (SELECT DISTINCT categorie, date_depot FROM valued_declarations) AS d
    JOIN market_prices AS p
        ON p.categorie = d.categorie AND date_scraping BETWEEN date_depot - 27 AND date_depot
    GROUP BY ALL
), rated AS (
    SELECT id, coalesce(n, 0) AS n_prices, recent AS prix_reference,
           CASE WHEN valeur_initiale > 0 AND mad_rate > 0 AND unit_kg > 0 AND poids > 0
                THEN valeur_initiale * mad_rate * unit_kg / poids / recent END AS ratio
    FROM valued_declarations LEFT JOIN known USING (categorie, date_depot)
)
SELECT *, CASE WHEN ratio < 0.8 THEN 'MINORE'
               WHEN ratio > 1.2 THEN 'MAJORE'
               WHEN ratio IS NOT NULL THEN 'NORMAL' END AS classe
FROM rated
