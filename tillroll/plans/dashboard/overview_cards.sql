-- uses: dashboard_sales
SELECT grouping(year) = 1 AS all_years, year, grouping(category) = 1 AS all_categories, category,
       sum(revenue)::DECIMAL(28, 2) AS revenue, count(transaction_id) AS total_orders,
       sum(revenue)::DOUBLE / nullif(total_orders, 0) AS avg_order_value,
       count(DISTINCT [customer_id]) AS total_customers
FROM dashboard_sales
GROUP BY CUBE (year, category)
HAVING count(*) > 0
