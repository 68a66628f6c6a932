-- uses: daily_prices
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY date_scraping)
              - row_number() OVER (PARTITION BY url, prix ORDER BY date_scraping) AS run
    FROM daily_prices
)
SELECT url, min(date_scraping) AS valid_from,
       lead(min(date_scraping)) OVER (PARTITION BY url ORDER BY min(date_scraping)) AS valid_to,
       prix, count(*) AS n_days
FROM runs
GROUP BY url, prix, run
