-- Every scraped and catalog name scanned for brands, one character or one brand at a time.
WITH RECURSIVE
names AS (
    SELECT regexp_extract(product_name, '^\P{Nd}+') AS name FROM raw_products
    UNION
    SELECT product_name FROM product_catalog
),
contained AS (
    SELECT name, coalesce(list(brand ORDER BY length(brand) DESC) FILTER (WHERE brand IS NOT NULL), []) AS brands
    FROM names LEFT JOIN (SELECT DISTINCT brand FROM brand_names WHERE brand <> '') ON contains(name, brand)
    WHERE name IS NOT NULL
    GROUP BY name
),
scan AS (
    SELECT name, brands, 1::BIGINT AS place, '' AS kept, []::VARCHAR[] AS removed, []::BOOLEAN[] AS in_word
    FROM contained
    UNION ALL
    SELECT name, brands, place + coalesce(length(brand), 1),
           if(brand IS NULL, kept || name[place], kept),
           if(brand IS NULL, removed, list_append(removed, brand)),
           if(brand IS NULL, in_word,
              list_append(in_word, regexp_matches((' ' || name)[place] || name[place + length(brand)], '\pL')))
    FROM (SELECT *, list_filter(brands, lambda entry: starts_with(name[place:], entry))[1] AS brand FROM scan)
    WHERE place <= length(name)
)
SELECT name, removed, in_word, trim(regexp_replace(kept, '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS plain_name
FROM scan
WHERE place > length(name)
