-- uses: silver_declarations
SELECT * REPLACE (upper(devise) AS devise) FROM silver_declarations
