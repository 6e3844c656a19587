-- uses: brand_scans
WITH entries AS (SELECT brand, count(*) AS listed FROM brand_names WHERE brand <> '' GROUP BY ALL),
uses AS (
    SELECT unnest(removed) AS brand, unnest(in_word) AS inside_word
    FROM product_catalog JOIN brand_scans ON name = product_name
)
SELECT brand, listed, count(inside_word) AS removals, count(*) FILTER (WHERE inside_word) AS inside_words,
       CASE WHEN removals = 0 THEN 'unused' WHEN avg(inside_word::INT) > 0.5 THEN 'cuts_words' ELSE 'sound' END
           AS verdict
FROM entries LEFT JOIN uses USING (brand)
GROUP BY brand, listed
