-- uses: valued_declarations
WITH short AS (
    SELECT *, CASE WHEN ratio < 0.05 THEN 0
                   ELSE poids / unit_kg * prix_reference - valeur_initiale * mad_rate END AS gap,
           CASE WHEN valeur > valeur_initiale THEN (valeur - valeur_initiale) * mad_rate
                ELSE 0 END AS uplift
    FROM valued_declarations WHERE classe = 'MINORE'
)
SELECT date_trunc('month', date_depot)::DATE AS filing_month, famille, pays,
       count(*) AS n_minore, count(*) FILTER (ratio < 0.05) AS n_slips,
       sum(gap) AS gap_mad, sum(least(uplift, gap)) AS recovered_mad,
       recovered_mad / nullif(gap_mad, 0) AS recovery_rate
FROM short
GROUP BY filing_month, famille, pays
