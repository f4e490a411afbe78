-- Every raw row with the first reason, if any, for which cleaning removes it.
-- uses: raw_rows
SELECT *,
       min(row_id) OVER (
           PARTITION BY data_source, transaction_id, customer_id, customer_name, email, phone, product_id,
                        product_name, category, price, quantity, discount, transaction_date, city,
                        purchase_location, payment_method, payment_status) AS first_copy,
       min(row_id) FILTER (status = 'successful') OVER (PARTITION BY data_source, transaction_id) AS first_success,
       CASE WHEN row_id > first_copy THEN 'exact_duplicate'
            WHEN status = 'failed' AND first_success IS NOT NULL THEN 'payment_conflict'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity' END AS reason
FROM raw_rows
