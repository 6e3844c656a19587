-- uses: daily_prices
SELECT retailer, product_id, scrape_date, price FROM daily_prices
