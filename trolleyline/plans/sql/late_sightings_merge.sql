SELECT retailer, product_id, scrape_date,
       min(price) FILTER (WHERE isfinite(price) AND price > 0) AS price,
       max(price) FILTER (WHERE isfinite(price) AND price > 0) AS high_price,
       count(DISTINCT sighting_id) AS sightings,
       count(DISTINCT sighting_id) FILTER (WHERE make_timestamp(epoch_us(landed_at))::DATE > scrape_date)
           AS late_sightings
FROM price_history
GROUP BY ALL
