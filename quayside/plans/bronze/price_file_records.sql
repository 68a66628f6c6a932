-- Each landed file as a list of records, each a list of unquoted fields.
SELECT file_id, csv_text,
       [[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
        FOR record IN regexp_extract_all(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''),
                                         '(?:"[^"]*"|[^"\r\n])+')] AS records,
       ['marque', 'modele', 'prix', 'devise', 'type_prix', 'site_source', 'url', 'date_scraping',
        'categorie'] AS expected
FROM price_files
