-- uses: stream_silver_declarations
SELECT date_depot, upper(devise) AS devise, count(*) AS n_declarations,
       coalesce(sum(valeur_initiale), 0)::DECIMAL(22, 2) AS declared_sum,
       coalesce(sum(valeur), 0)::DECIMAL(22, 2) AS assessed_sum,
       count(*) FILTER (valeur > valeur_initiale) AS n_raised
FROM (SELECT * FROM stream_silver_declarations
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1)
GROUP BY ALL
