-- uses: price_history_summary, comparison_keys
WITH calendar AS (
    SELECT max(scrape_date) AS today FROM price_history
), watched AS (
    SELECT subscriber_id, product_id, match_name, base_unit, quantity,
           count(*) OVER (PARTITION BY subscriber_id) AS items
    FROM price_watches JOIN comparison_keys USING (product_id), calendar
    WHERE today BETWEEN active_from AND coalesce(active_to, today)
    GROUP BY subscriber_id, product_id, match_name, base_unit, quantity
), offers AS (
    SELECT summary.retailer, match_name, base_unit, quantity AS pack_quantity, last_price
    FROM price_history_summary summary JOIN comparison_keys USING (product_id), calendar
    WHERE today - last_date <= 28
), costs AS (
    SELECT subscriber_id, product_id, items, retailer,
           min(last_price * greatest(ceil(round(quantity / pack_quantity, 6)), 1)) AS cost,
           min(cost) OVER (PARTITION BY subscriber_id, product_id) AS lowest
    FROM watched JOIN offers USING (match_name, base_unit)
    GROUP BY subscriber_id, product_id, items, retailer
)
SELECT subscriber_id, retailer, items, count(*) AS offered, sum(cost) AS basket_cost, sum(lowest) AS split_cost,
       row_number() OVER (
           PARTITION BY subscriber_id ORDER BY offered DESC, round(basket_cost, 6), retailer
       )::INT AS place
FROM costs
GROUP BY subscriber_id, retailer, items
