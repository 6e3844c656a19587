-- Each retailer's lowest unit price for the same goods in each month.
-- uses: comparison_keys
SELECT date_trunc('month', scrape_date)::DATE AS month_start, match_name, base_unit, price_history.retailer,
       min(price / quantity) AS offer
FROM price_history JOIN comparison_keys USING (product_id)
WHERE isfinite(price) AND price > 0
GROUP BY ALL
