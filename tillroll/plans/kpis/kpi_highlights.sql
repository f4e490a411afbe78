-- uses: revenue_by_product, orders_by_city, revenue_by_month
SELECT 'top_product' AS highlight, sort_order, product AS label, revenue AS amount
FROM revenue_by_product WHERE sort_order <= 5
UNION ALL
SELECT 'top_city_by_orders', 1, city, total_orders::DECIMAL(28, 2) FROM orders_by_city WHERE sort_order = 1
UNION ALL
(SELECT 'peak_month', 1, transaction_month_name || ' ' || transaction_year, revenue
 FROM revenue_by_month ORDER BY revenue DESC, sort_order LIMIT 1)
