-- uses: price_history_summary
SELECT seen.*, last_date AS price_date, last_price AS price, last_date IS NOT DISTINCT FROM last_seen AS in_stock
FROM (
    SELECT retailer, product_id, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen
    FROM price_history GROUP BY ALL
) seen
LEFT JOIN price_history_summary USING (retailer, product_id)
