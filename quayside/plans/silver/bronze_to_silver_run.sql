-- uses: declarations_quality_report, prices_quality_report
SELECT dataset, expected_rows,
       max(n_rows) FILTER (check_name = 'rows') AS bronze_rows,
       bronze_rows AS silver_rows,
       bronze_rows <> expected_rows AS volume_note,
       (sum(n_rows) FILTER (check_name = 'nulls'))::BIGINT AS null_cells,
       max(n_rows) FILTER (check_name LIKE 'duplicate%') AS duplicate_rows
FROM (SELECT 'declarations' AS dataset, 5000::BIGINT AS expected_rows, *
      FROM declarations_quality_report
      UNION ALL
      SELECT 'web_prices', 58, * FROM prices_quality_report)
GROUP BY dataset, expected_rows
