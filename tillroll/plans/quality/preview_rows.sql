-- uses: build_flat_fact
SELECT data_source AS table_name, row_number() OVER (PARTITION BY data_source ORDER BY row_id) AS sort_order,
       row_id, product_id, product_name, category, price
FROM raw_rows QUALIFY sort_order <= 3
UNION ALL
SELECT 'product_details', row_number() OVER (ORDER BY row_id) AS sort_order,
       row_id, product_id, product_name, category, if(isnan(price), NULL, price)
FROM product_details QUALIFY sort_order <= 3
UNION ALL
SELECT 'flat_fact', row_number() OVER (ORDER BY data_source, row_id) AS sort_order,
       row_id, product_id, product_name, category, price
FROM build_flat_fact QUALIFY sort_order <= 5
