-- uses: raw_rows, clean_product_details
SELECT r.data_source, r.row_id, r.product_id,
       CASE WHEN coalesce(r.price, 0) = 0 THEN p.price ELSE r.price END AS price,
       coalesce(r.price, 0) = 0 AS needed_price, p.category AS category_standard, p.price AS standard_price
FROM raw_rows r
LEFT JOIN (FROM clean_product_details WHERE is_lookup) p USING (product_id)
