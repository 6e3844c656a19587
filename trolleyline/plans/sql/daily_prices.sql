-- Each product's lowest finite, positive price on each day that has one.
SELECT retailer, product_id, scrape_date, min(price) AS price
FROM price_history
WHERE isfinite(price) AND price > 0
GROUP BY ALL
