WITH days AS (
    SELECT retailer, product_id, scrape_date, count(price) = 0 AS unpriced,
           min(price) FILTER (WHERE isfinite(price) AND price > 0) AS low,
           row_number() OVER (PARTITION BY retailer, product_id ORDER BY scrape_date) AS day_no
    FROM price_history
    GROUP BY retailer, product_id, scrape_date
),
spells AS (
    SELECT retailer, product_id, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
           count(*) AS unpriced_days, min(day_no) - 1 AS day_before, max(day_no) + 1 AS day_after
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY retailer, product_id ORDER BY day_no) AS spell
        FROM days WHERE unpriced
    )
    GROUP BY retailer, product_id, spell
)
SELECT s.* EXCLUDE (day_before, day_after), b.scrape_date AS back_date, a.low AS price_before, b.low AS price_after
FROM spells s
LEFT JOIN days a ON a.retailer = s.retailer AND a.product_id = s.product_id AND a.day_no = day_before
LEFT JOIN days b ON b.retailer = s.retailer AND b.product_id = s.product_id AND b.day_no = day_after
