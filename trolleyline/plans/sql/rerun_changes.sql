SELECT retailer, scrape_date, category, product_name, price, weight,
    count(*) FILTER (run_at = first_run) AS copies_before, count(*) FILTER (run_at = last_run) AS copies_after
FROM raw_products
JOIN (SELECT retailer, scrape_date, min(run_at) AS first_run, max(run_at) AS last_run FROM raw_products GROUP BY ALL)
    USING (retailer, scrape_date)
GROUP BY ALL
HAVING copies_before != copies_after
