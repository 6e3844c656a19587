-- uses: jevons_ratios
SELECT retailer, b AS month_start, coalesce(products, 0) AS matched_products, 100 * ratio AS price_index,
       ratio / lag(ratio) OVER (PARTITION BY retailer ORDER BY b) AS month_ratio
FROM (SELECT DISTINCT retailer, b FROM jevons_ratios) LEFT JOIN (FROM jevons_ratios WHERE a = base) USING (retailer, b)
