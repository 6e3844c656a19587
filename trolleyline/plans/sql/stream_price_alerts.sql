-- uses: sighting_verdicts
SELECT retailer, product_id, scrape_date, sighting_id, price, lag(scrape_date) OVER days AS previous_date,
       lag(price) OVER days AS previous_price, price / previous_price - 1 AS relative_change
FROM sighting_verdicts
WHERE verdict = 'accepted'
WINDOW days AS (PARTITION BY retailer, product_id ORDER BY scrape_date)
QUALIFY round(abs(relative_change), 6) >= 0.1
