WITH sightings AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM price_history WHERE price IS NOT NULL),
medians AS (
    SELECT retailer, product_id, median(price) FILTER (WHERE isfinite(price) AND price > 0) AS median_price
    FROM sightings GROUP BY ALL
)
SELECT *, CASE WHEN NOT isfinite(price) OR price <= 0 THEN 'invalid'
               WHEN round(price / median_price, 6) >= 5 THEN 'too_high'
               WHEN round(price / median_price, 6) <= 0.2 THEN 'too_low' END AS reason
FROM sightings JOIN medians USING (retailer, product_id)
WHERE reason IS NOT NULL
