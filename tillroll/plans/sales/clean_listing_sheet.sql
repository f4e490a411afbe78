-- uses: distinct_listings
WITH stripped AS (
    SELECT * REPLACE (coalesce(trim(outlet_name, (FROM white_space)), 'Unknown') AS outlet_name,
                      coalesce(trim(region, (FROM white_space)), 'Unknown') AS region,
                      coalesce(trim(listing_type, (FROM white_space)), 'Unknown') AS listing_type,
                      coalesce(trim(listing_status, (FROM white_space)), 'Unknown') AS listing_status)
    FROM distinct_listings
)
SELECT row_id, trim(product_id, (FROM white_space)) AS product_id,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(outlet_name, '\pL+|\PL+')], '') AS outlet_name,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(region, '\pL+|\PL+')], '') AS region,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(listing_type, '\pL+|\PL+')], '') AS listing_type,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(listing_status, '\pL+|\PL+')], '') AS listing_status,
       last_value(own_date IGNORE NULLS) OVER (ORDER BY row_id) AS listed_date,
       abs(coalesce(list_price, (SELECT median(list_price) FROM stripped))) AS list_price,
       abs(coalesce(stock_units, (SELECT median(stock_units) FROM stripped))) AS stock_units,
       coalesce(trim(remark, (FROM white_space)), 'Unknown') AS remark
FROM stripped
