-- uses: typed_records
SELECT retailer, scrape_date, run_at, category, count(*) AS records,
       count(*) FILTER (WHERE regexp_full_match(coalesce(product_name, ''), missing)) AS missing_name,
       count(*) FILTER (WHERE regexp_full_match(coalesce(price, ''), missing)) AS missing_price,
       count(*) FILTER (WHERE regexp_full_match(coalesce(weight, ''), missing)) AS missing_weight,
       count(*) FILTER (WHERE regexp_full_match(price, '[\t-\r\x{85}\pZ]*Out of Stock[\t-\r\x{85}\pZ]*'))
           AS out_of_stock,
       count(*) - count(number) - missing_price - out_of_stock AS malformed_price,
       count(*) - count(DISTINCT [product_name, price, weight]) AS repeats
FROM (
    SELECT raw.*, typed.price AS number, '[\t-\r\x{85}\pZ]*(N/A)?[\t-\r\x{85}\pZ]*' AS missing
    FROM raw_products raw JOIN typed_records typed USING (record_id)
)
GROUP BY retailer, scrape_date, run_at, category
