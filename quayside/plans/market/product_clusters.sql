-- uses: stg_market_prices
WITH RECURSIVE names AS (
    SELECT DISTINCT url, product_key FROM stg_market_prices
    WHERE url <> '' AND product_key IS NOT NULL
), links AS (
    SELECT DISTINCT a.url, b.url AS other FROM names AS a JOIN names AS b USING (product_key)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.url, links.other FROM reached JOIN links ON links.url = reached.other
)
SELECT reached.url, min(other) AS cluster_url, count(DISTINCT other) AS n_urls,
       count(DISTINCT product_key) AS n_keys
FROM reached JOIN names ON names.url = reached.other
GROUP BY ALL
