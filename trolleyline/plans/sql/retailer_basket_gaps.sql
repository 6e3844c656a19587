-- uses: monthly_offers
SELECT month_start, retailer, rival, count(*) AS goods, geomean(ratio) AS price_ratio,
       count(*) FILTER (WHERE ratio < 1 - 1e-9) AS cheaper,
       count(*) FILTER (WHERE ratio > 1 + 1e-9) AS dearer,
       count(*) FILTER (WHERE ratio BETWEEN 1 - 1e-9 AND 1 + 1e-9) AS level_count
FROM (
    SELECT month_start, a.retailer, b.retailer AS rival, a.offer / b.offer AS ratio
    FROM monthly_offers a JOIN monthly_offers b USING (month_start, match_name, base_unit)
    WHERE a.retailer <> b.retailer
)
GROUP BY ALL
