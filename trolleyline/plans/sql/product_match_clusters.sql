-- uses: similar_product_pairs, pack_size_parse
WITH RECURSIVE
pairs AS (
    SELECT left_id, right_id
    FROM similar_product_pairs
    JOIN pack_size_parse a ON a.product_id = left_id
    JOIN pack_size_parse b ON b.product_id = right_id
    WHERE a.quantity = b.quantity AND a.base_unit = b.base_unit
    UNION
    SELECT left_id, right_id
    FROM match_labels
    WHERE same_product
      AND left_id IN (SELECT product_id FROM product_catalog)
      AND right_id IN (SELECT product_id FROM product_catalog)
),
links AS MATERIALIZED (SELECT left_id, right_id FROM pairs UNION SELECT right_id, left_id FROM pairs),
reachable AS (
    SELECT product_id, product_id AS other_id FROM product_catalog
    UNION
    SELECT product_id, right_id FROM reachable JOIN links ON left_id = other_id
)
SELECT reachable.product_id, min(other_id) AS cluster_id, count(*) AS cluster_size,
       count(DISTINCT retailer) AS retailers
FROM reachable JOIN product_catalog other ON other.product_id = other_id
GROUP BY ALL
