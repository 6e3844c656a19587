WITH gaps AS (
    SELECT retailer, product_id, scrape_date AS last_seen,
           lead(scrape_date) OVER (PARTITION BY retailer, product_id ORDER BY scrape_date) AS next_seen
    FROM price_history
    QUALIFY next_seen - last_seen > 14
),
shop_days AS (SELECT DISTINCT retailer AS shop, scrape_date FROM price_history)
SELECT gaps.*, (next_seen - last_seen)::INT AS gap_days, count(scrape_date) AS retailer_days
FROM gaps LEFT JOIN shop_days ON shop = retailer AND scrape_date > last_seen AND scrape_date < next_seen
GROUP BY ALL
