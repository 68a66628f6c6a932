-- uses: valued_declarations
SELECT code_ngp, famille, count(*) AS n_declarations,
       count(*) FILTER (classe = 'MINORE') AS n_minore,
       count(*) FILTER (classe = 'NORMAL') AS n_normal,
       count(*) FILTER (classe = 'MAJORE') AS n_majore,
       n_minore / nullif(count(ratio), 0) AS share_minore,
       median(ratio) AS median_ratio,
       count(*) FILTER (valeur > valeur_initiale) AS n_raised
FROM valued_declarations
GROUP BY code_ngp, famille
