-- uses: market_prices
SELECT url,
       min(date_scraping) OVER (PARTITION BY url) AS first_seen,
       date_scraping AS last_seen, prix, modele,
       min(prix) OVER (PARTITION BY url) AS prix_min
FROM market_prices
WHERE url IS NOT NULL AND date_scraping IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url
                           ORDER BY date_scraping DESC, prix, modele NULLS LAST) = 1
