-- uses: lake_partition_reload, price_text_parse
WITH tidy AS (
    SELECT retailer, scrape_date, category, if(pounds > 0, pounds, NULL) AS pounds,
           trim(regexp_replace(product_name, '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS product_name,
           trim(regexp_replace(coalesce(weight, ''), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS weight
    FROM lake_partition_reload JOIN price_text_parse USING (record_id)
),
reached AS (SELECT DISTINCT retailer, scrape_date, category FROM tidy),
compared AS (
    SELECT retailer, category, later.scrape_date, earlier.scrape_date AS previous_date
    FROM reached later JOIN reached earlier USING (retailer, category)
    WHERE earlier.scrape_date = (
        SELECT max(scrape_date) FROM reached WHERE retailer = later.retailer AND scrape_date < later.scrape_date
    )
),
today AS (
    SELECT retailer, scrape_date, product_name, weight, previous_date, min(pounds) AS price, true AS is_listed
    FROM tidy JOIN compared USING (retailer, category, scrape_date) GROUP BY ALL
),
yesterday AS (
    SELECT retailer, compared.scrape_date, product_name, weight, previous_date, min(pounds) AS previous_price,
           true AS was_listed
    FROM tidy JOIN compared USING (retailer, category) WHERE tidy.scrape_date = previous_date GROUP BY ALL
)
SELECT retailer, scrape_date, product_name, weight, previous_date,
       CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed' ELSE 'repriced' END
           AS change_kind,
       price, previous_price
FROM today FULL JOIN yesterday USING (retailer, scrape_date, product_name, weight, previous_date)
WHERE product_name NOT IN ('', 'N/A') AND (change_kind <> 'repriced' OR price <> previous_price)
