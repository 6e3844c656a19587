-- uses: daily_prices
WITH fits AS (
    SELECT retailer, product_id, count(*) AS points, max(scrape_date) AS last_date,
           regr_slope(price, day) AS gradient, regr_intercept(price, day) AS fitted_price,
           if(min(price) = max(price), 1, regr_r2(price, day)) AS explained
    FROM (SELECT *, scrape_date - max(scrape_date) OVER (PARTITION BY retailer, product_id) AS day FROM daily_prices)
    GROUP BY ALL
)
SELECT retailer, product_id, points, last_date, if(abs(gradient) < 1e-10, 0, gradient) AS slope, fitted_price,
       if(abs(explained) < 1e-10, 0, explained) AS r_squared,
       last_date + 30 AS forecast_date, fitted_price + 30 * gradient AS forecast_price
FROM fits
WHERE points >= 2
