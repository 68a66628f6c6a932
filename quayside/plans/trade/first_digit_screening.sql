-- uses: stg_declarations
WITH digits AS (
    SELECT pays, [ltrim(v::VARCHAR, '0.')[1]::INTEGER FOR v IN list(valeur_initiale) IF v > 0] AS seen
    FROM stg_declarations
    GROUP BY pays
), shares AS (
    SELECT pays, len(seen) AS n, digit, log10(1 + 1 / digit) AS expected,
           len([d FOR d IN seen IF d = digit]) / if(n >= 110, n, NULL) - expected AS excess
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS digit FROM digits)
)
SELECT pays, n AS n_declarations, sum(n * excess ^ 2 / expected) AS chi_square,
       avg(abs(excess)) AS mean_deviation, arg_max(digit, excess) AS excess_digit,
       chi_square > 26.12 AND mean_deviation > 0.015 AS suspect
FROM shares
GROUP BY pays, n
