-- uses: jevons_ratios
SELECT onward.retailer, onward.b AS month_start, count(outward.ratio) AS bridges,
       100 * geomean(outward.ratio * onward.ratio) AS price_index
FROM jevons_ratios onward
LEFT JOIN jevons_ratios outward
    ON outward.retailer = onward.retailer AND outward.a = onward.base AND outward.b = onward.a
GROUP BY ALL
