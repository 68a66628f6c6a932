-- uses: duplicate_declaration_groups
SELECT *,
       coalesce(100 * n_rows / nullif((SELECT count(*) FROM declarations), 0), 0) AS pct
FROM (SELECT 'rows' AS check_name, '*' AS column_name, count(*) AS n_rows FROM silver_declarations
      UNION ALL
      SELECT 'nulls', *
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM silver_declarations)
            ON COLUMNS(*))
      UNION ALL
      SELECT 'duplicates', '*', count(*) FROM duplicate_declaration_groups)
