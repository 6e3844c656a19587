-- uses: pack_sizes, price_text_parse, typed_records
WITH plain AS (
    SELECT record_id, price AS plain_price,
           weight * CASE WHEN lower(unit) IN ('kg', 'l', 'litre', 'litres') THEN 1000
                         WHEN lower(unit) = 'cl' THEN 10
                         WHEN lower(unit) IN ('g', 'ml', 'pack', 'pk') THEN 1 END AS plain_size
    FROM typed_records
)
SELECT record_id, pounds, quantity, base_unit, pounds / quantity * if(base_unit = 'item', 1, 1000) AS unit_price,
       CASE WHEN unit_price IS NULL THEN NULL
            WHEN plain_price IS NULL THEN 'no_price'
            WHEN plain_size IS NULL THEN 'no_size'
            ELSE if(plain_size = quantity, 'right', 'wrong_size') END AS plain_reading
FROM raw_products
JOIN price_text_parse USING (record_id)
JOIN plain USING (record_id)
LEFT JOIN pack_sizes ON description = [product_name, weight]
