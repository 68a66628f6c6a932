-- uses: market_prices
SELECT url, date_scraping, min(prix) AS prix
FROM market_prices
WHERE url IS NOT NULL AND date_scraping IS NOT NULL
GROUP BY ALL
