-- uses: valued_declarations
SELECT id, date_depot, code_ngp, categorie, valeur_initiale * mad_rate AS valeur_mad,
       prix_reference, ratio, classe
FROM valued_declarations
