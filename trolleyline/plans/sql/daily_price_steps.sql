-- Each daily price beside the product's preceding one.
-- uses: daily_prices
SELECT *, lag(scrape_date) OVER days AS previous_date, lag(price) OVER days AS previous_price
FROM daily_prices
WINDOW days AS (PARTITION BY retailer, product_id ORDER BY scrape_date)
