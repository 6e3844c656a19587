-- uses: price_periods_merge
WITH spells AS (
    SELECT periods.retailer, coalesce(department, 'unknown') AS department, is_current,
           coalesce(valid_to, last_seen) - valid_from AS age_days
    FROM price_periods_merge periods LEFT JOIN product_catalog USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY periods.retailer, product_id ORDER BY valid_from) > 1
), ages AS (
    SELECT retailer, department, age_days::INTEGER AS age_days,
           sum(count(*)) OVER (PARTITION BY retailer, department ORDER BY spells.age_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (NOT is_current) AS changed, count(*) FILTER (is_current) AS censored
    FROM spells
    GROUP BY retailer, department, spells.age_days
)
SELECT *, product(1 - changed / at_risk) OVER (PARTITION BY retailer, department ORDER BY age_days) AS survival
FROM ages
