-- uses: monthly_prices
SELECT month_start, retailer, department, count(*) AS matched_products, geomean(ratio) AS annual_ratio,
       count(*) FILTER (WHERE ratio > 1) AS risers, count(*) FILTER (WHERE ratio < 1) AS fallers
FROM (
    SELECT now.month_start, now.retailer, coalesce(department, 'unknown') AS department, now.price / was.price AS ratio
    FROM monthly_prices now JOIN monthly_prices was USING (retailer, product_id)
    LEFT JOIN product_catalog USING (product_id)
    WHERE was.month_start = now.month_start - INTERVAL 12 MONTH
)
GROUP BY month_start, CUBE (retailer, department)
