-- uses: daily_prices
WITH lowest AS (
    SELECT product_id, scrape_date, min(price) AS price,
           min(price) IS DISTINCT FROM lag(min(price)) OVER (PARTITION BY product_id ORDER BY scrape_date) AS is_step
    FROM daily_prices
    GROUP BY product_id, scrape_date
), watched AS (
    SELECT *, scrape_date >= active_from AND (active_to IS NULL OR scrape_date <= active_to) AS in_period
    FROM price_watches LEFT JOIN lowest USING (product_id)
)
SELECT watch_id, product_id,
       arg_max(price, scrape_date) FILTER (WHERE scrape_date < active_from) AS opening_price,
       count(*) FILTER (WHERE in_period) AS priced_days,
       coalesce(list(scrape_date ORDER BY scrape_date) FILTER (WHERE in_period AND is_step), []) AS step_dates,
       coalesce(list(price ORDER BY scrape_date) FILTER (WHERE in_period AND is_step), []) AS step_prices,
       coalesce(step_prices[-1], opening_price) AS closing_price
FROM watched
GROUP BY watch_id, product_id
