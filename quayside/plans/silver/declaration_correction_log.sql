-- uses: typed_filings
SELECT message_id, id,
       concat_ws(',',
           CASE WHEN date_depot IS DISTINCT FROM was.date_depot THEN 'date_depot' END,
           CASE WHEN valeur_initiale IS DISTINCT FROM was.valeur_initiale
                THEN 'valeur_initiale' END,
           CASE WHEN valeur IS DISTINCT FROM was.valeur THEN 'valeur' END,
           CASE WHEN poids IS DISTINCT FROM was.poids THEN 'poids' END,
           CASE WHEN poids_initial IS DISTINCT FROM was.poids_initial THEN 'poids_initial' END,
           CASE WHEN code_ngp <> was.code_ngp THEN 'code_ngp' END,
           CASE WHEN code_ngp_initial <> was.code_ngp_initial THEN 'code_ngp_initial' END,
           CASE WHEN pays <> was.pays THEN 'pays' END,
           CASE WHEN devise <> was.devise THEN 'devise' END) AS changed_columns,
       valeur - was.valeur AS valeur_change
FROM (SELECT *, lag(f) OVER (PARTITION BY id ORDER BY sent_at NULLS FIRST, message_id) AS was
      FROM typed_filings AS f
      WHERE valid OR message_id IS NULL)
WHERE was.id IS NOT NULL
