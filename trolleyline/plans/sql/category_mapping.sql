-- uses: comparison_keys
WITH stocked AS (
    SELECT *, count(*) OVER (PARTITION BY retailer, category) AS goods
    FROM (
        SELECT DISTINCT retailer, category, match_name, base_unit
        FROM comparison_keys JOIN product_catalog USING (product_id, retailer)
    )
)
SELECT a.retailer, a.category, b.retailer AS rival, b.category AS rival_category, a.goods, count(*) AS shared_goods,
       count(*) / (a.goods + b.goods - count(*)) AS overlap
FROM stocked a JOIN stocked b USING (match_name, base_unit)
WHERE a.retailer <> b.retailer
GROUP BY a.retailer, a.category, a.goods, b.retailer, b.category, b.goods
QUALIFY row_number() OVER (
    PARTITION BY a.retailer, a.category, b.retailer ORDER BY count(*) DESC, b.goods, b.category
) = 1
