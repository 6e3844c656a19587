-- Every sighting judged against the newest date among its product's priced sightings that arrived before it.
SELECT *, CASE WHEN NOT is_priced THEN 'unpriced'
               WHEN scrape_date < newest_date THEN 'late'
               WHEN scrape_date = newest_date THEN 'repeated'
               ELSE 'accepted' END AS verdict
FROM (
    SELECT *, coalesce(isfinite(price) AND price > 0, false) AS is_priced,
           max(if(is_priced, scrape_date, NULL)) OVER (
               PARTITION BY retailer, product_id ORDER BY landed_at, sighting_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_date
    FROM price_history
)
