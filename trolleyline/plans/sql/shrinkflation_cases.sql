-- uses: price_history_summary, comparison_keys
WITH packs AS (
    SELECT summary.*, match_name, base_unit, quantity, brand
    FROM price_history_summary summary JOIN comparison_keys USING (product_id) JOIN brand_attribution USING (product_id)
)
SELECT retailer, a.product_id AS old_product_id, b.product_id AS new_product_id,
       a.last_date AS old_date, b.first_date AS new_date, a.quantity AS old_quantity, b.quantity AS new_quantity,
       a.last_price AS old_price, b.first_price AS new_price,
       (new_price / new_quantity) / (old_price / old_quantity) AS unit_price_ratio
FROM packs a JOIN packs b USING (retailer, match_name, base_unit)
WHERE a.brand IS NOT DISTINCT FROM b.brand
  AND new_quantity < old_quantity AND new_quantity >= old_quantity / 2
  AND new_date - old_date BETWEEN 1 AND 35
  AND round(unit_price_ratio, 6) > 1
