-- uses: price_file_records
WITH loadable AS (
    SELECT file_id,
           [CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
                                    '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN',
                                    'None', 'n/a', 'nan', 'null') THEN field END
            FOR field IN record] AS f
    FROM (SELECT file_id, unnest(records[2:]) AS record
          FROM price_file_records WHERE records[1] = expected)
    WHERE len(record) = 9
)
SELECT file_id, f[1] AS marque, f[2] AS modele,
       CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(f[3] AS DOUBLE))
            THEN try_cast(f[3] AS DOUBLE) END AS prix,
       f[4] AS devise, f[5] AS type_prix, f[6] AS site_source, f[7] AS url, f[8] AS date_scraping,
       f[9] AS categorie
FROM loadable
