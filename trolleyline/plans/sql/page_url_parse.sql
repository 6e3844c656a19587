WITH addresses AS (
    SELECT page_id, if(regexp_full_match(url, 'https?://[^\t-\r\x{85}\pZ]*'), split_part(url, '#', 1), '') AS address
    FROM listing_pages
),
parameters AS (
    SELECT *, list_filter(string_split(regexp_extract(address, '\?(.*)', 1), '&'),
                          lambda parameter: split_part(parameter, '=', 1) = 'page')[1] AS page
    FROM addresses
)
SELECT page_id, nullif(split_part(split_part(address, '?', 1), '/', 5), '') AS category,
       if(regexp_full_match(page, 'page=\d{1,9}'), try_cast(page[6:] AS INT), 1) AS page_no
FROM parameters
