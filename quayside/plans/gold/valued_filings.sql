-- uses: typed_filings, market_prices
-- Stored declarations (no message_id) and feed messages, valued against their category's median.
SELECT f.*, t.famille, t.categorie, t.unit_kg, r.rate_date, r.mad_rate, m.prix_reference,
       CASE WHEN valeur_initiale > 0 AND mad_rate > 0 AND unit_kg > 0 AND poids > 0
            THEN valeur_initiale * mad_rate * unit_kg / poids / prix_reference END AS ratio,
       CASE WHEN ratio < 0.8 THEN 'MINORE'
            WHEN ratio > 1.2 THEN 'MAJORE'
            WHEN ratio IS NOT NULL THEN 'NORMAL' END AS classe
FROM (SELECT * REPLACE (upper(devise) AS devise) FROM typed_filings) AS f
ASOF LEFT JOIN fx_rates AS r ON r.devise = f.devise AND r.rate_date <= f.date_depot
LEFT JOIN tariff_codes AS t ON t.code_ngp = f.code_ngp
LEFT JOIN (SELECT categorie, median(cents) / 100 AS prix_reference
           FROM market_prices GROUP BY ALL) AS m ON m.categorie = t.categorie
