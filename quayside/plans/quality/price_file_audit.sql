-- uses: price_file_records
SELECT file_id,
       CASE WHEN len(records) = 0 THEN 'EMPTY'
            WHEN records[1] = expected THEN 'OK'
            WHEN list_sort(records[1]) = list_sort(expected) THEN 'REORDERED'
            ELSE 'BAD_HEADER' END AS verdict,
       len(records[2:]) AS n_records,
       len([record FOR record IN records IF len(record) <> len(records[1])]) AS n_ragged,
       CASE WHEN len(records) > 0
            THEN nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) END AS copy_of
FROM price_file_records
