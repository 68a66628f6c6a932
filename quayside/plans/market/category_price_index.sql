-- uses: market_prices
WITH monthly AS (
    SELECT categorie, url, date_trunc('month', date_scraping)::DATE AS price_month,
           median(cents) AS price
    FROM market_prices
    WHERE url IS NOT NULL AND categorie IS NOT NULL AND date_scraping IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT m.categorie, m.price_month, count(*) AS n_listings, count(was.price) AS n_matched,
           coalesce(geomean(m.price / was.price), 1) AS link
    FROM monthly AS m
    LEFT JOIN monthly AS was ON was.categorie = m.categorie AND was.url = m.url
        AND was.price_month = m.price_month - INTERVAL 1 MONTH
    GROUP BY m.categorie, m.price_month
)
SELECT *, 100 * product(link) OVER (PARTITION BY categorie ORDER BY price_month) AS price_index
FROM links
