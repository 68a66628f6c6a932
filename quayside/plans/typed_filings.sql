-- Stored declarations (no message_id) and distinct feed messages, typed by the same rules.
-- A double is rounded from its shortest decimal form, hence the detour through text.
SELECT message_id, id, sent_at, received_at,
       date_depot IS NOT NULL AND code_ngp IS NOT NULL AND code_ngp_initial IS NOT NULL
           AND pays IS NOT NULL AND devise IS NOT NULL
           AND len([x FOR x IN [valeur_initiale, valeur, poids, poids_initial]
                    IF x > 0 AND NOT isnan(x)]) = 4 AS valid,
       CASE WHEN regexp_full_match(date_depot, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            THEN try_cast(trim(date_depot, ' ') AS DATE) END AS date_depot,
       try_cast(valeur_initiale::VARCHAR AS DECIMAL(12, 2)) AS valeur_initiale,
       try_cast(valeur::VARCHAR AS DECIMAL(12, 2)) AS valeur,
       try_cast(poids::VARCHAR AS DECIMAL(12, 3)) AS poids,
       try_cast(poids_initial::VARCHAR AS DECIMAL(12, 3)) AS poids_initial,
       trim(code_ngp, ' ') AS code_ngp,
       trim(code_ngp_initial, ' ') AS code_ngp_initial,
       trim(pays, ' ') AS pays,
       trim(devise, ' ') AS devise
FROM (SELECT * FROM declarations UNION ALL BY NAME SELECT DISTINCT * FROM declaration_feed)
