-- uses: valued_declarations
SELECT unnest(['fct_declarations_valuation', 'mart_risk_by_hs_code', 'mart_daily_kpis'])
           AS model_name,
       'table' AS model_kind,
       unnest([count(*), count(DISTINCT [code_ngp]), count(DISTINCT [date_depot])]) AS n_rows,
       count(*) FILTER (classe = 'MINORE') AS n_minore,
       count(*) FILTER (classe = 'MAJORE') AS n_majore
FROM valued_declarations
UNION ALL
SELECT 'stg_declarations', 'view', count(*), NULL, NULL FROM declarations
UNION ALL
SELECT 'stg_market_prices', 'view', count(*), NULL, NULL FROM web_prices
