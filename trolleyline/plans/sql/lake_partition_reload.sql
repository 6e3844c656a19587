SELECT * FROM raw_products QUALIFY run_at = max(run_at) OVER (PARTITION BY retailer, scrape_date)
