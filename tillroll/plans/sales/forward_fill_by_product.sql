-- uses: dated_listings
SELECT row_id, product_id, own_date,
       last_value(own_date IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY row_id) AS filled_date
FROM dated_listings
