WITH worded AS (
    SELECT same_product,
           list_distinct(regexp_extract_all(lower(concat(designation)), '[\pL\pN]+')) AS goods,
           list_distinct(regexp_extract_all(lower(concat(marque, ' ', modele)), '[\pL\pN]+'))
               AS shop
    FROM match_reviews WHERE same_product IS NOT NULL
), scored AS (
    SELECT same_product, len(list_intersect(goods, shop)) AS shared,
           len(list_distinct(goods || shop)) AS either
    FROM worded
)
SELECT pct::INTEGER AS threshold_pct, count(shared) AS n_flagged,
       count(*) FILTER (same_product) AS n_hits,
       n_hits / nullif(n_flagged, 0) AS hit_rate,
       n_hits / (SELECT nullif(count(*), 0) FROM scored WHERE same_product) AS recall_rate
FROM generate_series(10, 100, 10) AS thresholds(pct)
LEFT JOIN scored ON either > 0 AND 100 * shared >= pct * either
GROUP BY pct
