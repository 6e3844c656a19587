-- uses: late_sightings_merge
SELECT retailer, department, month_start, count(DISTINCT product) AS products, count(*) AS product_days,
       count(*) - count(price) AS unpriced_days,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM (
    SELECT days.retailer, coalesce(department, 'unknown') AS department,
           date_trunc('month', scrape_date)::DATE AS month_start, (days.retailer, product_id) AS product, price
    FROM late_sightings_merge days LEFT JOIN product_catalog USING (product_id)
)
GROUP BY CUBE (retailer, department, month_start)
HAVING count(*) > 0
