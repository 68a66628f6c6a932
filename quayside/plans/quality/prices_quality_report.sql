-- uses: silver_prices
SELECT *,
       coalesce(100 * n_rows / nullif((SELECT count(*) FROM web_prices), 0), 0) AS pct
FROM (SELECT 'rows' AS check_name, '*' AS column_name, count(*) AS n_rows FROM silver_prices
      UNION ALL
      SELECT 'nulls', *
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM silver_prices) ON COLUMNS(*))
      UNION ALL
      SELECT 'invalid_url', 'url', count(*) FROM silver_prices
      WHERE url IS NULL OR NOT starts_with(url, 'https://www.bazar.example')
      UNION ALL
      SELECT 'invalid_price', 'prix', count(*) FROM silver_prices WHERE prix IS NULL OR prix <= 0
      UNION ALL
      SELECT 'duplicate_url', 'url', count(*)
      FROM (SELECT url FROM silver_prices QUALIFY count(*) OVER (PARTITION BY url) > 1))
