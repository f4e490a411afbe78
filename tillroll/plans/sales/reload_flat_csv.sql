-- The flat fact with empty text as null.
-- uses: build_flat_fact
SELECT * REPLACE (
    nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
    nullif(customer_name, '') AS customer_name, nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category,
    nullif(transaction_date, '') AS transaction_date, nullif(city, '') AS city,
    nullif(purchase_location, '') AS purchase_location, nullif(payment_method, '') AS payment_method,
    nullif(payment_status, '') AS payment_status, nullif(category_standard, '') AS category_standard)
FROM build_flat_fact
