WITH words AS (
    SELECT product_id, retailer, unnest(word_set) AS word, len(word_set) AS size
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS word_set
          FROM product_catalog)
)
SELECT a.product_id AS left_id, b.product_id AS right_id, count(*)::INT AS shared_words,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.product_id < b.product_id AND a.retailer <> b.retailer
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
