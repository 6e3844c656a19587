-- uses: lake_partition_reload
SELECT trim('/' || retailer || '/raw/', '/') || '/' || retailer || strftime(scrape_date, '_%Y%m%d.') || file_format
           AS object_key,
       retailer, scrape_date, file_format, count(*) AS records, count(DISTINCT nullif(category, '')) AS categories
FROM (SELECT *, unnest(['csv', 'parquet']) AS file_format FROM lake_partition_reload)
GROUP BY ALL
