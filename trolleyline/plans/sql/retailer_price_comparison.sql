-- uses: monthly_offers
SELECT month_start, match_name, base_unit, count(*) AS retailers, low AS low_unit_price, high AS high_unit_price,
       high / low AS spread,
       min(retailer) FILTER (WHERE offer / low - 1 <= 1e-9) AS cheapest,
       min(retailer) FILTER (WHERE 1 - offer / high <= 1e-9) AS dearest
FROM (
    SELECT *, min(offer) OVER goods AS low, max(offer) OVER goods AS high
    FROM monthly_offers
    WINDOW goods AS (PARTITION BY month_start, match_name, base_unit)
)
GROUP BY ALL
HAVING count(*) >= 2
