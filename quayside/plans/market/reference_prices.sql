-- uses: market_prices
SELECT product_key, count(*) AS n_prices, count(DISTINCT url) AS n_urls,
       median(cents) / 100 AS prix_reference, min(prix) AS prix_min, max(prix) AS prix_max,
       max(date_scraping) AS last_seen
FROM market_prices
WHERE product_key IS NOT NULL
GROUP BY ALL
