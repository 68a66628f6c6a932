-- uses: market_prices
SELECT product_key, url, date_scraping, prix, middle / 100 AS prix_median,
       CASE WHEN cents > middle THEN 'HIGH' ELSE 'LOW' END AS direction
FROM market_prices
JOIN (SELECT product_key, median(cents) AS middle
      FROM market_prices GROUP BY ALL HAVING count(*) >= 5) USING (product_key)
WHERE cents > 3 * middle OR 3 * cents < middle
