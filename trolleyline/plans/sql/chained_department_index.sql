-- uses: monthly_prices
WITH ratios AS (
    SELECT coalesce(department, 'unknown') AS department, now.month_start, now.price / was.price AS ratio
    FROM monthly_prices now
    LEFT JOIN product_catalog USING (product_id)
    LEFT JOIN monthly_prices was ON was.retailer = now.retailer AND was.product_id = now.product_id
                                AND was.month_start = now.month_start - INTERVAL 1 MONTH
),
months AS (
    SELECT department, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM ratios GROUP BY department
),
links AS (
    SELECT department, month_start, count(ratio) AS matched_products, coalesce(geomean(ratio), 1) AS link_ratio
    FROM months LEFT JOIN ratios USING (department, month_start) GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY department ORDER BY month_start) AS price_index FROM links
