-- uses: price_change_alerts, comparison_keys
WITH offers AS (
    SELECT daily_prices.retailer AS rival, scrape_date AS rival_date, match_name, base_unit,
           price / quantity AS rival_unit_price
    FROM daily_prices JOIN comparison_keys USING (product_id)
)
SELECT alert.retailer, product_id, scrape_date, rival, price / quantity AS unit_price, rival_date, rival_unit_price,
       unit_price / rival_unit_price AS price_ratio
FROM price_change_alerts alert JOIN comparison_keys USING (product_id) JOIN offers USING (match_name, base_unit)
WHERE rival <> alert.retailer AND rival_date BETWEEN scrape_date - 14 AND scrape_date
QUALIFY row_number() OVER (
    PARTITION BY alert.retailer, product_id, scrape_date, rival ORDER BY rival_date DESC, rival_unit_price
) = 1
