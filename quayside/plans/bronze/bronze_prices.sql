-- uses: loadable_price_records
SELECT * EXCLUDE (file_id) FROM loadable_price_records
