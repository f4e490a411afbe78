-- The sales under the dashboard's names.
-- uses: build_flat_fact
SELECT transaction_date_parsed AS date, transaction_year AS year, transaction_quarter AS quarter,
       transaction_month AS month, transaction_month_name AS month_name, category_standard AS category,
       purchase_location AS channel, city, payment_method, product_name, transaction_id, customer_id,
       try_cast(discount::VARCHAR AS DECIMAL(28, 6)) AS rate, coalesce(revenue, 0) AS revenue
FROM build_flat_fact
