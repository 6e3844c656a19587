WITH texts AS (
    SELECT record_id, lower(regexp_replace(coalesce(price, ''), '[\t-\r\x{85}\pZ]', '', 'g')) AS text FROM raw_products
),
forms AS (
    SELECT record_id,
           list_transform(regexp_extract_all(replace(text, ',', ''), '\d+(\.\d+)?'), lambda n: n::DOUBLE) AS numbers,
           CASE WHEN text IN ('', 'n/a') THEN 'missing'
                WHEN text = 'outofstock' THEN 'out_of_stock'
                WHEN regexp_full_match(text, '(now)?£?\d+(,\d{3})*(\.\d+)?(each)?') THEN 'pounds'
                WHEN regexp_full_match(text, '\d+p') THEN 'pence'
                WHEN regexp_full_match(text, '\d+for£\d+(,\d{3})*(\.\d+)?') AND numbers[1] > 0 THEN 'multibuy'
                WHEN regexp_full_match(text, '£\d+(,\d{3})*(\.\d+)?/kg') THEN 'per_kg'
                ELSE 'unreadable' END AS price_form
    FROM texts
)
SELECT record_id, price_form,
       CASE price_form WHEN 'pounds' THEN numbers[1]
                       WHEN 'pence' THEN numbers[1] / 100
                       WHEN 'multibuy' THEN numbers[2] / numbers[1] END AS pounds
FROM forms
