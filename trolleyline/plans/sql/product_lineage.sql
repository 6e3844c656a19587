-- uses: price_history_summary, comparison_keys
WITH RECURSIVE packs AS (
    SELECT summary.*, match_name, base_unit, quantity, brand
    FROM price_history_summary summary
    LEFT JOIN comparison_keys USING (product_id) LEFT JOIN brand_attribution USING (product_id)
), links AS (
    SELECT retailer, a.product_id AS old_id, b.product_id AS new_id
    FROM packs a JOIN packs b USING (retailer, match_name, base_unit)
    WHERE a.brand IS NOT DISTINCT FROM b.brand
      AND b.quantity BETWEEN a.quantity / 2 AND a.quantity * 2
      AND b.first_date - a.last_date BETWEEN 1 AND 35
    QUALIFY row_number() OVER (PARTITION BY retailer, old_id ORDER BY b.first_date, new_id) = 1
        AND row_number() OVER (PARTITION BY retailer, new_id ORDER BY a.last_date DESC, old_id) = 1
), chains AS (
    SELECT packs.retailer, product_id, NULL::BIGINT AS predecessor_id, product_id AS lineage_id, 1 AS generation,
           last_price / first_price AS unit_price_ratio, first_price / quantity AS first_unit_price
    FROM packs ANTI JOIN links ON packs.retailer = links.retailer AND product_id = new_id
    UNION ALL
    SELECT packs.retailer, new_id, old_id, lineage_id, generation + 1,
           last_price / quantity / first_unit_price, first_unit_price
    FROM chains
    JOIN links ON chains.retailer = links.retailer AND chains.product_id = old_id
    JOIN packs ON packs.retailer = links.retailer AND packs.product_id = new_id
)
SELECT * EXCLUDE (first_unit_price) FROM chains
