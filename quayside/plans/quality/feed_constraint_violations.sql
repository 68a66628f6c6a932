WITH texts AS (
    SELECT * FROM declaration_feed
    UNPIVOT INCLUDE NULLS (x FOR name IN (date_depot, code_ngp, code_ngp_initial, pays, devise))
), amounts AS (
    SELECT * FROM declaration_feed
    UNPIVOT INCLUDE NULLS (x FOR name IN (valeur_initiale, valeur, poids, poids_initial))
), violations(rule_name, column_name, message_id, id) AS (
    SELECT 'not_null', name, message_id, id FROM texts WHERE x IS NULL
    UNION
    SELECT 'not_null', name, message_id, id FROM amounts WHERE x IS NULL OR isnan(x)
    UNION
    SELECT 'positive', name, message_id, id FROM amounts WHERE x <= 0
), rules(rule_name, column_name) AS (
    SELECT 'not_null', unnest(['date_depot', 'valeur_initiale', 'valeur', 'poids', 'poids_initial',
                               'code_ngp', 'code_ngp_initial', 'pays', 'devise'])
    UNION ALL
    SELECT 'positive', unnest(['valeur_initiale', 'valeur', 'poids', 'poids_initial'])
)
SELECT rule_name, column_name, count(message_id) AS n_messages,
       count(DISTINCT id) AS n_declarations, min(message_id) AS first_message_id
FROM rules LEFT JOIN violations USING (rule_name, column_name)
GROUP BY ALL
