-- uses: brand_attribution, pack_size_parse
-- A mark after every word stands in for the look-ahead that DuckDB's patterns lack.
WITH unsized AS (
    SELECT product_id, regexp_replace(
        regexp_replace(plain_name, '(\pL+)', '\1' || chr(1), 'g'),
        '(?i)(\d+ ?(x\x01|×) ?)?\d+(,\d{3})*(\.\d+)? ?(kg|g|ml|cl|litres|litre|l|pack|pk|per\x01 pack)\x01',
        ' ', 'g').replace(chr(1), '') AS text
    FROM brand_attribution
)
SELECT product_id, retailer,
       array_to_string(list_sort(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '\pL+'))), ' ')
           AS match_name,
       base_unit, quantity
FROM product_catalog JOIN unsized USING (product_id) JOIN pack_size_parse USING (product_id)
WHERE match_name <> '' AND quantity IS NOT NULL
