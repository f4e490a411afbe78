-- uses: build_flat_fact, feed_names
WITH raw AS (
    SELECT data_source,
           [count(row_id), count(*) FILTER (reason = 'exact_duplicate'),
            count(*) FILTER (lower(payment_status) = 'failed'), count(row_id) FILTER (coalesce(quantity, 0) <= 0),
            count(row_id) FILTER (coalesce(price, 0) = 0), count(row_id) FILTER (transaction_date IS NULL),
            count(DISTINCT transaction_id), count(DISTINCT customer_id), count(DISTINCT product_id)] AS figures
    FROM feed_names LEFT JOIN judged_rows USING (data_source)
    GROUP BY data_source
), final AS (
    SELECT [count(*), NULL, NULL, NULL, NULL, count(*) FILTER (transaction_date_parsed IS NULL),
            count(DISTINCT transaction_id), count(DISTINCT customer_id), count(DISTINCT product_id)] AS figures
    FROM build_flat_fact
)
SELECT unnest(['Total Rows', 'Exact Duplicate Rows Removed', 'Failed Payment Rows Removed',
               'Invalid Quantity Rows Removed', 'Missing Prices Imputed', 'Rows with Null Dates',
               'Unique Transaction IDs', 'Unique Customers', 'Unique Products']) AS metric,
       unnest((SELECT figures FROM raw WHERE data_source = 'retail_data1')) AS retail_data1_raw,
       unnest((SELECT figures FROM raw WHERE data_source = 'retail_data2')) AS retail_data2_raw,
       unnest((SELECT figures FROM final)) AS final_combined
