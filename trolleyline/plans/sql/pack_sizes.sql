-- The size that each combination of name and weight gives, if any.
WITH described AS (
    SELECT [product_name, weight] AS description, product_name, weight FROM product_catalog
    UNION
    SELECT [product_name, weight], product_name, weight FROM raw_products
),
sources AS (
    SELECT description, 1 AS preference, weight AS text FROM described
    UNION ALL
    SELECT description, 2, '1pk' FROM described
    WHERE regexp_full_match(weight, '(?i)[\t-\r\x{85}\pZ]*each[\t-\r\x{85}\pZ]*')
    UNION ALL
    SELECT description, 3, product_name FROM described
),
sizes AS (
    SELECT description, preference, unnest(regexp_extract(
        lower(text),
        '(?:(\d+)[\t-\r\x{85}\pZ]*[x×][\t-\r\x{85}\pZ]*)?(\d+(?:,\d{3})*(?:\.\d+)?)[\t-\r\x{85}\pZ]*'
            || '(kg|g|ml|cl|litres|litre|l|pack|pk|per pack)(?:\PL|$)',
        ['multiplier', 'number', 'unit']))
    FROM sources
),
readings AS (
    SELECT description, coalesce(try_cast(multiplier AS BIGINT), 1) AS packs,
           round(packs * replace(number, ',', '')::DOUBLE
                 * CASE WHEN unit = 'cl' THEN 10 WHEN unit IN ('kg', 'l', 'litre', 'litres') THEN 1000 ELSE 1 END,
                 6) AS quantity,
           CASE WHEN unit LIKE '%g' THEN 'g' WHEN unit LIKE 'p%' THEN 'item' ELSE 'ml' END AS base_unit,
           if(preference = 3, 'name', 'weight') AS found_in
    FROM sizes
    WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY preference) = 1
)
SELECT * FROM readings WHERE quantity > 0
