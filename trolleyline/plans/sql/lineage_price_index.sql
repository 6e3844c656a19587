-- uses: monthly_prices, product_lineage
WITH units AS (
    SELECT monthly_prices.retailer, product_id, lineage_id, generation, month_start,
           price / coalesce(quantity, 1) AS unit_price
    FROM monthly_prices JOIN product_lineage USING (retailer, product_id) LEFT JOIN comparison_keys USING (product_id)
), ratios AS (
    SELECT retailer, month_start, unit_price / lag(unit_price) OVER line AS ratio,
           product_id = lag(product_id) OVER line AS is_same_product
    FROM units
    WINDOW line AS (PARTITION BY retailer, lineage_id ORDER BY month_start, generation)
), months AS (
    SELECT retailer, month_start,
           count(*) FILTER (WHERE is_same_product) AS matched_products,
           count(*) FILTER (WHERE NOT is_same_product) AS successions,
           coalesce(geomean(if(is_same_product, ratio, NULL)), 1) AS by_product,
           coalesce(geomean(ratio), 1) AS by_lineage
    FROM ratios
    GROUP BY ALL
)
SELECT retailer, month_start, matched_products, successions,
       100 * product(by_product) OVER so_far AS product_index, 100 * product(by_lineage) OVER so_far AS lineage_index
FROM months
WINDOW so_far AS (PARTITION BY retailer ORDER BY month_start)
