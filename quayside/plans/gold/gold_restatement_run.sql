-- uses: valued_filings
WITH versions AS (
    SELECT *, message_id IS NULL AS held_before,
           row_number() OVER (PARTITION BY id
                              ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1 AS holds_after
    FROM valued_filings
    WHERE valid OR message_id IS NULL
), keyed AS (
    SELECT 'mart_risk_by_hs_code' AS mart_name, code_ngp AS mart_key, * FROM versions
    UNION ALL
    SELECT 'mart_daily_kpis', date_depot::VARCHAR, * FROM versions
)
SELECT mart_name, mart_key,
       count(*) FILTER (held_before) AS n_before,
       count(*) FILTER (holds_after) AS n_after,
       count(*) FILTER (held_before AND classe = 'MINORE') AS minore_before,
       count(*) FILTER (holds_after AND classe = 'MINORE') AS minore_after,
       CASE WHEN mart_name = 'mart_daily_kpis'
            THEN coalesce(sum(valeur * mad_rate) FILTER (held_before), 0) END AS assessed_before,
       CASE WHEN mart_name = 'mart_daily_kpis'
            THEN coalesce(sum(valeur * mad_rate) FILTER (holds_after), 0) END AS assessed_after
FROM keyed
WHERE held_before OR holds_after
GROUP BY mart_name, mart_key
