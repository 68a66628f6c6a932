SELECT nullif(marque, '') AS marque,
       nullif(modele, '') AS modele,
       CASE WHEN isfinite(prix) THEN prix END AS prix,
       nullif(devise, '') AS devise,
       nullif(type_prix, '') AS type_prix,
       nullif(site_source, '') AS site_source,
       nullif(url, '') AS url,
       nullif(date_scraping, '') AS date_scraping,
       nullif(categorie, '') AS categorie
FROM web_prices
