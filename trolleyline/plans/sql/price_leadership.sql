-- uses: price_change_alerts, comparison_keys
WITH moves AS (
    SELECT DISTINCT retailer, match_name, base_unit, scrape_date, direction
    FROM price_change_alerts JOIN (SELECT product_id, match_name, base_unit FROM comparison_keys) USING (product_id)
), offers AS (
    SELECT DISTINCT daily_prices.retailer AS rival, match_name, base_unit, scrape_date AS rival_date
    FROM daily_prices JOIN comparison_keys USING (product_id)
), chances AS (
    SELECT DISTINCT moves.*, rival
    FROM moves JOIN offers USING (match_name, base_unit)
    WHERE rival <> retailer AND rival_date - scrape_date BETWEEN 1 AND 28
), reactions AS (
    SELECT chances.*, min(answer.scrape_date - chances.scrape_date) AS lag_days
    FROM chances LEFT JOIN moves answer
      ON answer.retailer = rival AND answer.match_name = chances.match_name AND answer.base_unit = chances.base_unit
     AND answer.direction = chances.direction AND abs(answer.scrape_date - chances.scrape_date) <= 28
    GROUP BY ALL
)
SELECT retailer, rival, direction, count(*) AS leads, count(lag_days) AS followed, followed / leads AS follow_rate,
       median(lag_days) AS median_lag_days
FROM reactions
WHERE lag_days IS NULL OR lag_days > 0
GROUP BY retailer, rival, direction
