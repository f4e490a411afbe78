-- uses: judged_rows
SELECT data_source, row_id, transaction_id, customer_id, customer_name, email, phone, product_id, product_name,
       category, price, quantity, discount, transaction_date, city, purchase_location, payment_method,
       status AS payment_status
FROM judged_rows
WHERE reason IS NULL
