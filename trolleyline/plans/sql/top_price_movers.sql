-- uses: monthly_prices
SELECT now.retailer, now.month_start, if(now.price > was.price, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY now.retailer, now.month_start, direction
           ORDER BY sign(was.price - now.price) * (now.price / was.price), product_id
       )::INT AS place,
       product_id, product_name, now.price, was.price AS previous_price, now.price / was.price AS price_ratio
FROM monthly_prices now JOIN monthly_prices was USING (retailer, product_id)
LEFT JOIN product_catalog USING (product_id)
WHERE was.month_start = now.month_start - INTERVAL 1 MONTH AND now.price <> was.price
QUALIFY place <= 10
