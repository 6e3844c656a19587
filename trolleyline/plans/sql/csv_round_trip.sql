-- uses: typed_records
SELECT record_id, nullif(retailer, '') AS retailer, scrape_date, nullif(category, '') AS category,
       nullif(product_name, '') AS product_name, nullif(raw.price, '') AS price, nullif(raw.weight, '') AS weight,
       price_per_unit
FROM raw_products raw JOIN typed_records USING (record_id)
