-- uses: valued_declarations
WITH stale AS (
    SELECT devise, rate_date, mad_rate, max(date_depot - rate_date)::INTEGER AS max_age_days,
           count(*) AS n_declarations, sum(valeur_initiale) AS declared
    FROM valued_declarations WHERE date_depot - rate_date > 3
    GROUP BY ALL
)
SELECT s.* EXCLUDE (declared), declared * s.mad_rate AS declared_mad,
       declared * (r.mad_rate - s.mad_rate) AS shift_mad
FROM stale AS s ASOF LEFT JOIN fx_rates AS r ON r.devise = s.devise AND r.rate_date > s.rate_date
