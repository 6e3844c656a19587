-- uses: pack_sizes
SELECT product_id, packs, quantity, base_unit, found_in
FROM product_catalog LEFT JOIN pack_sizes ON description = [product_name, weight]
