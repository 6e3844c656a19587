WITH instants AS (
    SELECT retailer, product_id, landed_at, max(scrape_date) AS scrape_date, count(DISTINCT sighting_id) AS sightings,
           coalesce(lead(landed_at) OVER (PARTITION BY retailer, product_id ORDER BY landed_at), max(landed_at) OVER ())
               > landed_at + INTERVAL 672 HOUR AS falls_silent
    FROM price_history
    GROUP BY retailer, product_id, landed_at
),
ended AS (
    SELECT *, min(if(falls_silent, landed_at, NULL)) OVER (PARTITION BY retailer, product_id ORDER BY landed_at DESC)
                  AS last_landed_at
    FROM instants
)
SELECT retailer, product_id, last_landed_at, last_landed_at + INTERVAL 672 HOUR AS delisted_at,
       max(scrape_date) AS last_scrape_date, sum(sightings)::BIGINT AS sightings
FROM ended
WHERE last_landed_at IS NOT NULL
GROUP BY ALL
