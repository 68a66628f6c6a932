-- uses: daily_prices
WITH steps AS (
    SELECT date_scraping AS this_day, lag(date_scraping) OVER (ORDER BY date_scraping) AS last_day
    FROM (SELECT DISTINCT date_scraping FROM daily_prices)
    QUALIFY last_day IS NOT NULL
), earlier AS (
    SELECT steps.*, url, prix FROM steps JOIN daily_prices ON date_scraping = last_day
), later AS (
    SELECT steps.*, url, prix FROM steps JOIN daily_prices ON date_scraping = this_day
)
SELECT this_day AS date_scraping, url, last_day AS previous_day,
       CASE WHEN earlier.prix IS NULL THEN 'ADDED'
            WHEN later.prix IS NULL THEN 'REMOVED'
            ELSE 'REPRICED' END AS change_kind,
       earlier.prix AS old_prix, later.prix AS new_prix
FROM earlier FULL JOIN later USING (this_day, last_day, url)
WHERE earlier.prix IS DISTINCT FROM later.prix
