-- For each retailer and two months a and b, the geometric mean of price in b over price in a.
-- uses: monthly_prices
SELECT retailer, was.month_start AS a, now.month_start AS b, count(*) AS products,
       geomean(now.price / was.price) AS ratio,
       min(was.month_start) OVER (PARTITION BY retailer) AS base
FROM monthly_prices was JOIN monthly_prices now USING (retailer, product_id)
GROUP BY retailer, was.month_start, now.month_start
