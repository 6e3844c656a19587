-- uses: typed_records, brand_scans
SELECT record_id, retailer, scrape_date, category, plain_name AS product_name,
       typed.price, typed.weight, unit, price_per_unit
FROM raw_products
JOIN typed_records typed USING (record_id)
LEFT JOIN brand_scans ON name = nullif(regexp_extract(product_name, '^\P{Nd}+'), '')
