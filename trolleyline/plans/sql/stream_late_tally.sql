-- uses: sighting_verdicts
SELECT retailer, make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
       count(*) FILTER (WHERE verdict = 'accepted') AS accepted,
       count(*) FILTER (WHERE verdict = 'repeated') AS repeated,
       count(*) FILTER (WHERE verdict = 'late') AS late,
       count(*) FILTER (WHERE verdict = 'unpriced') AS unpriced,
       (max(newest_date - scrape_date) FILTER (WHERE verdict = 'late'))::INT AS max_days_behind
FROM sighting_verdicts
GROUP BY ALL
