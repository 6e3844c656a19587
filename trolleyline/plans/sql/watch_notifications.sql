-- uses: daily_price_steps
SELECT subscriber_id, retailer, product_id, scrape_date, price, previous_price,
       count(*) AS watches, min(watch_id) AS first_watch_id
FROM daily_price_steps JOIN price_watches USING (product_id)
WHERE price <> previous_price
  AND scrape_date >= active_from AND (active_to IS NULL OR scrape_date <= active_to)
  AND round(abs(price / previous_price - 1), 6) >= if(threshold IS NULL OR isnan(threshold), 0.1, threshold)
GROUP BY ALL
