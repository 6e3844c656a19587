-- uses: lake_partition_reload, clean_products
SELECT retailer, scrape_date, category, count(*) AS records, count(price) AS priced,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price,
       count(DISTINCT product_name) FILTER (WHERE product_name <> '') AS names
FROM clean_products SEMI JOIN lake_partition_reload USING (record_id)
WHERE scrape_date > (SELECT max(scrape_date) - 7 FROM raw_products)
GROUP BY ALL
