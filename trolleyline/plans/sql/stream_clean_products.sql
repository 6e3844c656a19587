-- uses: clean_products
SELECT * EXCLUDE (reason), if(reason IS NULL, 'clean', 'quarantine') AS destination, reason
FROM (
    SELECT clean.*,
           CASE WHEN regexp_full_match(raw.product_name, '[\t-\r\x{85}\pZ]*N/A[\t-\r\x{85}\pZ]*')
                     OR coalesce(clean.product_name, '') = '' THEN 'no_name'
                WHEN clean.price IS NULL THEN 'no_price'
                WHEN clean.price <= 0 THEN 'bad_price' END AS reason
    FROM clean_products clean JOIN raw_products raw USING (record_id)
)
