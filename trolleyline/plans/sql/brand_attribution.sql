-- uses: brand_scans
SELECT product_id, removed[1] AS brand, coalesce(len(removed), 0)::INT AS removals,
       coalesce(list_contains(in_word, true), false) AS inside_word, plain_name
FROM product_catalog LEFT JOIN brand_scans ON name = product_name
