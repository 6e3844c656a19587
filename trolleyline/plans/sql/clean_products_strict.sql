-- uses: typed_records
SELECT retailer, scrape_date, run_at, category, count(*) AS records,
       count(*) FILTER (WHERE bad) AS bad_prices,
       min(record_id) FILTER (WHERE bad) AS first_bad_id,
       arg_min(price, record_id) FILTER (WHERE bad) AS first_bad_price,
       NOT bool_or(bad) AS accepted,
       if(bool_or(bad), 0, count(*)) AS published
FROM (
    SELECT raw.*, raw.price IS NOT NULL AND typed.price IS NULL AS bad
    FROM raw_products raw JOIN typed_records typed USING (record_id)
)
GROUP BY ALL
