-- uses: clean_transactions
SELECT city, count(transaction_id) AS total_orders, row_number() OVER (ORDER BY total_orders DESC, city) AS sort_order
FROM clean_transactions
WHERE city IS NOT NULL
GROUP BY city
