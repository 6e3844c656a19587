-- uses: daily_prices
WITH cases AS (SELECT *, date_trunc('quarter', scrape_date)::DATE AS origin FROM daily_prices),
fits AS (
    SELECT retailer, product_id, origin, arg_max(price, scrape_date) AS last_price,
           regr_slope(price, scrape_date - origin) AS slope, regr_intercept(price, scrape_date - origin) AS level
    FROM (SELECT DISTINCT retailer, product_id, origin FROM cases) JOIN daily_prices USING (retailer, product_id)
    WHERE scrape_date < origin
    GROUP BY ALL
    HAVING count(*) >= 2
),
errors AS (
    SELECT retailer, origin, ((scrape_date - origin) // 7 + 1)::INT AS horizon_week, count(*) AS cases,
           avg(abs(price - level - slope * (scrape_date - origin))) AS trend, avg(abs(price - last_price)) AS naive
    FROM cases JOIN fits USING (retailer, product_id, origin)
    WHERE scrape_date - origin <= 55
    GROUP BY ALL
)
SELECT * EXCLUDE (trend, naive), if(trend < 1e-10, 0, trend) AS trend_mae, if(naive < 1e-10, 0, naive) AS naive_mae
FROM errors
