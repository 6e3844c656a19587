-- uses: daily_price_steps
WITH starts AS (
    SELECT retailer, product_id, scrape_date AS valid_from,
           lead(scrape_date) OVER (PARTITION BY retailer, product_id ORDER BY scrape_date) AS valid_to
    FROM daily_price_steps
    WHERE price IS DISTINCT FROM previous_price
)
SELECT starts.*, max(scrape_date) AS last_seen, price, count(*) AS priced_days, valid_to IS NULL AS is_current
FROM starts JOIN daily_prices USING (retailer, product_id)
WHERE scrape_date >= valid_from AND (valid_to IS NULL OR scrape_date < valid_to)
GROUP BY ALL
