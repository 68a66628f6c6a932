SELECT trim(marque, ' ') AS marque,
       trim(modele, ' ') AS modele,
       try_cast(prix::VARCHAR AS DECIMAL(10, 2)) AS prix,
       upper(trim(devise, ' ')) AS devise,
       trim(type_prix, ' ') AS type_prix,
       trim(site_source, ' ') AS site_source,
       trim(url, ' ') AS url,
       CASE WHEN regexp_full_match(date_scraping, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            THEN try_cast(trim(date_scraping, ' ') AS DATE) END AS date_scraping,
       trim(categorie, ' ') AS categorie
FROM web_prices
