-- uses: build_flat_fact
SELECT row_id, transaction_id, customer_id, customer_name, product_id, product_name,
       category AS transaction_category, category_standard AS category, purchase_location AS channel, city,
       transaction_date_parsed AS date, transaction_year, transaction_month, transaction_month_name,
       transaction_quarter, quantity, price, standard_price, discount, payment_method, data_source, revenue
FROM build_flat_fact
