-- uses: daily_prices
WITH seen AS (
    SELECT retailer, product_id, date_trunc('week', scrape_date)::DATE AS week_start,
           arg_max(price, scrape_date) AS latest
    FROM daily_prices GROUP BY ALL
),
weeks AS (
    SELECT retailer, product_id,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM seen GROUP BY retailer, product_id
),
panel AS (
    SELECT weeks.*, if(weeks.week_start - seen.week_start <= 28, latest, NULL) AS price,
           ((weeks.week_start - seen.week_start) // 7)::INT AS age_weeks
    FROM weeks ASOF JOIN seen USING (retailer, product_id, week_start)
)
SELECT *, min(price) OVER recent AS low_13_weeks, avg(price) OVER recent AS mean_13_weeks
FROM panel
WINDOW recent AS (PARTITION BY retailer, product_id ORDER BY week_start ROWS 12 PRECEDING)
