-- uses: stg_declarations
SELECT id, rate_date, mad_rate, valeur_initiale * mad_rate AS declared_mad,
       valeur * mad_rate AS assessed_mad
FROM stg_declarations AS d
ASOF LEFT JOIN fx_rates AS r ON r.devise = d.devise AND r.rate_date <= d.date_depot
