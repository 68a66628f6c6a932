-- uses: stg_declarations
SELECT d.code_ngp_initial, d.code_ngp, count(*) AS n_declarations,
       count(*) / any_value(n_declared) AS share_of_declared,
       count(*) FILTER (valeur > valeur_initiale) AS n_raised,
       any_value(declared.famille = assessed.famille) AS same_famille,
       row_number() OVER (PARTITION BY d.code_ngp_initial
                          ORDER BY count(*) DESC, d.code_ngp)::INTEGER AS flow_no
FROM (SELECT *, count(*) OVER (PARTITION BY code_ngp_initial) AS n_declared
      FROM stg_declarations) AS d
LEFT JOIN tariff_codes AS declared ON declared.code_ngp = d.code_ngp_initial
LEFT JOIN tariff_codes AS assessed ON assessed.code_ngp = d.code_ngp
WHERE d.code_ngp <> d.code_ngp_initial
GROUP BY d.code_ngp_initial, d.code_ngp
