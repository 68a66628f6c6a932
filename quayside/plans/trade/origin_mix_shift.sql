-- uses: stg_declarations
WITH filed AS (
    SELECT code_ngp, pays, year(date_depot)::INTEGER AS filed_in FROM stg_declarations
), years AS (
    SELECT code_ngp, filed_in, count(*) AS n FROM filed GROUP BY ALL HAVING n >= 30
), gains AS (
    SELECT y.code_ngp, y.filed_in AS filing_year, y.n AS n_current, was.n AS n_previous, pays,
           sum(CASE WHEN f.filed_in = y.filed_in THEN was.n ELSE -y.n END) AS gain
    FROM years AS y
    JOIN years AS was ON was.code_ngp = y.code_ngp AND was.filed_in = y.filed_in - 1
    JOIN filed AS f ON f.code_ngp = y.code_ngp AND f.filed_in IN (y.filed_in, was.filed_in)
    GROUP BY ALL
)
SELECT code_ngp, filing_year, n_current, n_previous,
       sum(abs(gain) / n_current / n_previous) / 2 AS mix_shift,
       first(pays ORDER BY gain DESC, pays) AS top_gainer
FROM gains
GROUP BY ALL
