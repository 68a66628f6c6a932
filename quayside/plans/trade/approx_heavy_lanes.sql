-- uses: stg_declarations
SELECT code_ngp, pays, devise, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM stg_declarations
GROUP BY code_ngp, pays, devise
QUALIFY approx_count >= 0.002 * n_total
