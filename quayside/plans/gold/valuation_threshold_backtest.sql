-- uses: valued_declarations
WITH used AS (
    SELECT ratio, valeur > valeur_initiale AS raised
    FROM valued_declarations WHERE ratio IS NOT NULL AND valeur IS NOT NULL
)
SELECT pct::INTEGER AS threshold_pct, count(ratio) AS n_flagged, count(*) FILTER (raised) AS n_hits,
       n_hits / nullif(n_flagged, 0) AS hit_rate,
       n_hits / (SELECT nullif(count(*), 0) FROM used WHERE raised) AS recall_rate
FROM generate_series(50, 100, 5) AS thresholds(pct) LEFT JOIN used ON ratio < pct / 100
GROUP BY pct
