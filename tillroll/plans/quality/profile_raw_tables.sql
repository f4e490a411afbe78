-- uses: raw_rows, feed_names
WITH products AS (
    SELECT 'product_details' AS table_name, count(*) AS row_count, 4 AS column_count, count(COLUMNS(*)) AS "\0"
    FROM (SELECT product_id, product_name, category, if(isnan(price), NULL, price) AS price FROM product_details)
), feeds AS (
    SELECT data_source AS table_name, count(row_id) AS row_count, 16 AS column_count,
           count(COLUMNS(* EXCLUDE (data_source, row_id, exported_at, status))) AS "\0"
    FROM (FROM feed_names LEFT JOIN raw_rows USING (data_source))
    GROUP BY data_source
), filled AS (
    UNPIVOT (FROM products UNION ALL BY NAME FROM feeds)
    ON COLUMNS(* EXCLUDE (table_name, row_count, column_count)) INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('price', 'quantity', 'discount') THEN 'double' ELSE 'string' END AS data_type,
       row_count, column_count, row_count - filled_count AS null_count
FROM filled
