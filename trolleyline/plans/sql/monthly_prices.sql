-- Each product's lowest price in each calendar month.
-- uses: daily_prices
SELECT retailer, product_id, date_trunc('month', scrape_date)::DATE AS month_start, min(price) AS price
FROM daily_prices
GROUP BY ALL
