-- uses: outlet_rows, clean_product_details
WITH attempts AS (
    SELECT DISTINCT *, coalesce(lower(trim(status_of_payment, (FROM white_space))), 'nan') AS status FROM outlet_rows
), sales AS (
    FROM attempts
    QUALIFY quantity > 0
        AND NOT (status = 'failed' AND bool_or(status = 'successful') OVER (PARTITION BY pos_transaction_id))
), priced AS (
    SELECT s.product_id, p.category AS category_standard,
           CASE WHEN s.unit_price IS NULL OR s.price = 0 THEN p.price ELSE s.price END AS paid,
           try_cast(round_even(coalesce(paid, 0) * s.quantity * 100, 0) AS BIGINT) AS cents
    FROM sales s
    LEFT JOIN (FROM clean_product_details WHERE is_lookup) p USING (product_id)
)
SELECT product_id, category_standard, count(*) AS sale_count,
       coalesce(sum(try_cast(cents * 0.01 AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS revenue
FROM priced
GROUP BY ALL
