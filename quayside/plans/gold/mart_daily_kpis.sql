-- uses: valued_declarations
SELECT date_depot, count(*) AS n_declarations,
       count(*) FILTER (classe = 'MINORE') AS n_minore,
       count(*) FILTER (classe = 'NORMAL') AS n_normal,
       count(*) FILTER (classe = 'MAJORE') AS n_majore,
       count(*) FILTER (ratio IS NULL) AS n_unvalued,
       coalesce(sum(valeur_initiale * mad_rate), 0) AS declared_mad,
       coalesce(sum(valeur * mad_rate), 0) AS assessed_mad,
       count(*) FILTER (code_ngp <> code_ngp_initial) AS n_reclassified
FROM valued_declarations
GROUP BY ALL
