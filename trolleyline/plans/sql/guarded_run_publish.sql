WITH RECURSIVE runs AS (
    SELECT retailer, scrape_date, run_at, count(*) AS records, list(DISTINCT category) AS names,
           row_number() OVER (PARTITION BY retailer, scrape_date ORDER BY run_at) AS turn
    FROM raw_products
    GROUP BY retailer, scrape_date, run_at
), offers AS (
    SELECT *, 0::BIGINT AS lost_categories, 'created' AS outcome, {since: run_at, size: records, names: names} AS live
    FROM runs
    WHERE turn = 1
    UNION ALL
    SELECT runs.*, len(live.names) - len(list_intersect(live.names, runs.names)) AS lost,
           if(10 * lost > len(live.names), 'held', 'replaced') AS verdict,
           if(verdict = 'held', live, {since: runs.run_at, size: runs.records, names: runs.names})
    FROM offers JOIN runs USING (retailer, scrape_date)
    WHERE runs.turn = offers.turn + 1
)
SELECT retailer, scrape_date, run_at, records, len(names) AS categories, lost_categories, outcome,
       live.since AS live_run_at, live.size AS live_records
FROM offers
