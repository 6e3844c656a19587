-- uses: price_history_summary, pack_size_parse
SELECT coalesce(department, 'unknown') AS department, base_unit,
       row_number() OVER (
           PARTITION BY coalesce(department, 'unknown'), base_unit
           ORDER BY last_price / quantity, product_id, summary.retailer
       )::INT AS place,
       summary.retailer, product_id, last_date AS price_date, last_price AS price, last_price / quantity AS unit_price
FROM price_history_summary summary JOIN pack_size_parse USING (product_id) JOIN product_catalog USING (product_id)
WHERE quantity IS NOT NULL AND (SELECT max(scrape_date) FROM price_history) - last_date <= 28
QUALIFY place <= 10
