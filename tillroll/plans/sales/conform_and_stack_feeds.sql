-- uses: raw_rows, outlet_rows
SELECT data_source, transaction_id, customer_id, customer_name, email, phone, product_id, product_name, category,
       price, quantity, discount, transaction_date, city, purchase_location, payment_method, payment_status
FROM raw_rows
UNION ALL
SELECT 'outlet_feed', pos_transaction_id, customer_id, NULL, buyer_email, phone, product_id, sold_product_name,
       item_category, price, quantity, NULL, date_of_transaction, city, sale_location, method_of_payment,
       status_of_payment
FROM outlet_rows
