-- The plain reading of each raw record's price and weight.
WITH texts AS (
    SELECT record_id, weight,
           regexp_extract(replace(price, '£', ''),
                          '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1) AS number
    FROM raw_products
),
numbers AS (
    SELECT record_id,
           if(isfinite(try_cast(number AS DOUBLE)), try_cast(number AS DOUBLE), NULL) AS price,
           try_cast(regexp_extract(weight, '\d+') AS DOUBLE) AS weight,
           nullif(regexp_extract(texts.weight, '([a-zA-Z]+)([^\pL\pN_]|$)', 1), '') AS unit
    FROM texts
)
SELECT *, CASE WHEN weight <> 0 THEN price / weight
               WHEN weight = 0 AND price > 0 THEN 'inf'::DOUBLE
               WHEN weight = 0 AND price < 0 THEN '-inf'::DOUBLE END AS price_per_unit
FROM numbers
