-- uses: clean_transactions, impute_missing_prices, feed_names
WITH sales AS (
    SELECT *, EXISTS (FROM clean_product_details p WHERE p.product_id = s.product_id) AS is_known
    FROM impute_missing_prices s SEMI JOIN clean_transactions USING (data_source, row_id)
)
SELECT data_source, count(row_id) AS sale_count, count(*) FILTER (needed_price) AS prices_needed,
       count(row_id) FILTER (price IS NULL) AS prices_still_null, count(*) FILTER (NOT is_known) AS unmatched_rows
FROM feed_names LEFT JOIN sales USING (data_source)
GROUP BY data_source
