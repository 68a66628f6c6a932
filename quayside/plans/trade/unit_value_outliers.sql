-- uses: stg_declarations
SELECT *, CASE WHEN unit_value < q1 THEN 'LOW' ELSE 'HIGH' END AS direction
FROM (SELECT id, code_ngp, devise, valeur_initiale::DOUBLE / poids::DOUBLE AS unit_value,
             quantile_cont(unit_value, 0.25) OVER peers AS q1,
             quantile_cont(unit_value, 0.75) OVER peers AS q3
      FROM stg_declarations
      WHERE valeur_initiale > 0 AND poids > 0
      WINDOW peers AS (PARTITION BY code_ngp, devise)
      QUALIFY count(*) OVER peers >= 20)
WHERE unit_value < q1 - 1.5 * (q3 - q1) OR unit_value > q3 + 1.5 * (q3 - q1)
