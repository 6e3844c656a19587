-- uses: daily_price_steps
WITH episodes AS (
    SELECT retailer, product_id, cut.scrape_date AS start_date, min(later.scrape_date) AS end_date,
           cut.previous_price AS regular_price
    FROM daily_price_steps cut JOIN daily_prices later USING (retailer, product_id)
    WHERE round(cut.price / cut.previous_price, 6) <= 0.9
      AND later.scrape_date > cut.scrape_date AND round(later.price / cut.previous_price, 6) >= 0.95
    GROUP BY ALL
)
SELECT episodes.*, min(price) AS low_price, count(*) AS priced_days, 1 - min(price) / regular_price AS depth
FROM episodes JOIN daily_prices USING (retailer, product_id)
WHERE end_date - start_date <= 42 AND scrape_date >= start_date AND scrape_date < end_date
GROUP BY retailer, product_id, start_date, end_date, regular_price
