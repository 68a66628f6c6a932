-- uses: declarations_in_mad
WITH used AS (
    SELECT famille, date_trunc('month', date_depot)::DATE AS filing_month, assessed_mad AS amount
    FROM stg_declarations JOIN declarations_in_mad USING (id) JOIN tariff_codes USING (code_ngp)
    WHERE assessed_mad IS NOT NULL
), grid AS (
    SELECT DISTINCT famille,
           unnest((SELECT generate_series(min(filing_month), max(filing_month), INTERVAL 1 MONTH)
                   FROM used))::DATE AS filing_month
    FROM tariff_codes
), totals AS (
    SELECT famille, filing_month, count(amount) AS n_declarations,
           coalesce(sum(amount), 0) AS assessed_mad
    FROM grid LEFT JOIN used USING (famille, filing_month)
    GROUP BY ALL
)
SELECT t.*,
       sum(t.assessed_mad) OVER (PARTITION BY t.famille, year(t.filing_month)
                                 ORDER BY t.filing_month) AS ytd_mad,
       t.assessed_mad / nullif(was.assessed_mad, 0) AS yoy_ratio
FROM totals AS t
LEFT JOIN totals AS was
    ON was.famille = t.famille AND was.filing_month = t.filing_month - INTERVAL 1 YEAR
