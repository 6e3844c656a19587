-- uses: daily_price_steps
SELECT retailer, product_id,
       min(scrape_date) AS first_date, first(price ORDER BY scrape_date) AS first_price,
       max(scrape_date) AS last_date, last(price ORDER BY scrape_date) AS last_price,
       min(price) AS min_price, first(scrape_date ORDER BY price, scrape_date) AS min_date, max(price) AS max_price,
       count(*) AS priced_days,
       count(*) FILTER (WHERE price > previous_price) AS rises,
       count(*) FILTER (WHERE price < previous_price) AS falls
FROM daily_price_steps
GROUP BY ALL
