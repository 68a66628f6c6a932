-- uses: daily_prices
SELECT url, date_scraping, lag(date_scraping) OVER history AS previous_day,
       lag(prix) OVER history AS old_prix, prix AS new_prix
FROM daily_prices
WINDOW history AS (PARTITION BY url ORDER BY date_scraping)
QUALIFY 5 * abs(new_prix - old_prix) >= old_prix
