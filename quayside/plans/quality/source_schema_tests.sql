-- uses: silver_declarations, silver_prices
WITH tested(test_name, n_tested, n_passing) AS (
    SELECT 'code_format', count(*), count(*) FILTER (regexp_full_match(code_ngp, '[0-9]{8}'))
    FROM silver_declarations
    UNION ALL
    SELECT 'code_known', count(*), count(t.code_ngp)
    FROM silver_declarations AS d LEFT JOIN tariff_codes AS t ON t.code_ngp = d.code_ngp
    UNION ALL
    SELECT 'initial_code_known', count(*), count(t.code_ngp)
    FROM silver_declarations AS d LEFT JOIN tariff_codes AS t ON t.code_ngp = d.code_ngp_initial
    UNION ALL
    SELECT 'pays_known', count(*), count(*) FILTER (pays IN (SELECT pays FROM country_currencies))
    FROM silver_declarations
    UNION ALL
    SELECT 'devise_quoted', count(*), count(*) FILTER (devise IN (SELECT devise FROM fx_rates))
    FROM silver_declarations
    UNION ALL
    SELECT 'goods_declaration_known', count(*),
           count(*) FILTER (id IN (SELECT id FROM declarations))
    FROM declared_goods
    UNION ALL
    SELECT 'categorie_known', count(*),
           count(*) FILTER (categorie IN (SELECT categorie FROM price_categories))
    FROM silver_prices
    UNION ALL
    SELECT 'type_prix_accepted', count(*), count(*) FILTER (type_prix = 'RETAIL_TTC')
    FROM silver_prices
    UNION ALL
    SELECT 'url_day_unique', count(*),
           count(*) FILTER (n = 1 OR url IS NULL OR date_scraping IS NULL)
    FROM (SELECT *, count(*) OVER (PARTITION BY trim(url, ' '), trim(date_scraping, ' ')) AS n
          FROM web_prices)
)
SELECT test_name, n_tested, n_tested - n_passing AS n_failing, n_tested = n_passing AS passed
FROM tested
