-- uses: stg_declarations
WITH used AS (
    SELECT id, pays, date_depot AS filing_day
    FROM stg_declarations SEMI JOIN country_currencies USING (pays)
), grid AS (
    SELECT pays,
           unnest((SELECT generate_series(min(filing_day), max(filing_day), INTERVAL 1 DAY)
                   FROM used))::DATE AS filing_day
    FROM country_currencies
), counts AS (
    SELECT pays, filing_day, count(id) AS n_declarations,
           CASE WHEN filing_day - min(filing_day) OVER () >= 56
                THEN sum(count(id)) OVER (PARTITION BY pays, dayofweek(filing_day)
                                          ORDER BY filing_day
                                          ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) / 8
           END AS baseline
    FROM grid LEFT JOIN used USING (pays, filing_day)
    GROUP BY pays, filing_day
)
SELECT *, CASE WHEN baseline IS NULL OR baseline < 2 THEN NULL
               WHEN n_declarations > 2 * baseline THEN 'SPIKE'
               WHEN 2 * n_declarations < baseline THEN 'DROP'
               ELSE 'NONE' END AS alert
FROM counts
