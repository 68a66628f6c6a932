-- uses: silver_declarations
SELECT pays, d.devise, c.devise AS usual_devise,
       CASE WHEN c.devise IS NULL THEN 'UNKNOWN_COUNTRY'
            WHEN d.devise = c.devise THEN 'USUAL'
            WHEN d.devise IN ('USD', 'EUR') THEN 'ALTERNATE'
            ELSE 'INCOHERENT' END AS verdict,
       count(*) AS n_declarations,
       count(*) / sum(count(*)) OVER (PARTITION BY pays) AS share_of_pays
FROM silver_declarations AS d LEFT JOIN country_currencies AS c USING (pays)
GROUP BY pays, d.devise, c.devise
