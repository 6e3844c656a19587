WITH runs AS (
    SELECT retailer, scrape_date, run_at, count(*) AS products, list(DISTINCT category) AS found
    FROM raw_products GROUP BY ALL
),
requests AS (SELECT retailer, list(DISTINCT category) AS wanted FROM requested_categories GROUP BY ALL)
SELECT retailer, scrape_date, run_at, products,
       coalesce(len(wanted), 0) AS requested,
       len(found) AS categories_found,
       coalesce(len(list_filter(wanted, lambda name: name NOT IN found)), 0) AS categories_empty,
       len(list_filter(found, lambda name: wanted IS NULL OR name NOT IN wanted)) AS categories_unrequested,
       run_at = max(run_at) OVER (PARTITION BY retailer, scrape_date) AS is_latest
FROM runs LEFT JOIN requests USING (retailer)
