-- uses: line_scores, stg_declarations
-- The lines that match a product, with the category under which that product is listed most.
WITH shelves AS (
    SELECT name, categorie
    FROM price_tokens WHERE categorie IN (SELECT categorie FROM price_categories)
    GROUP BY name, categorie
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, categorie) = 1
), best AS (
    SELECT line_id, score, categorie FROM line_scores JOIN shelves USING (name)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY score DESC, categorie) = 1
)
SELECT line_id, id, code_ngp_initial, code_ngp, categorie AS market_categorie, score
FROM declared_goods JOIN best USING (line_id) JOIN stg_declarations USING (id)
