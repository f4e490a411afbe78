-- uses: dashboard_sales
WITH products AS (
    SELECT grouping(year) = 1 AS all_years, year, grouping(category) = 1 AS all_categories, category,
           city, product_name, sum(revenue) AS earned, count(transaction_id) AS orders
    FROM dashboard_sales
    GROUP BY CUBE (year, category), city, product_name
)
SELECT all_years, year, all_categories, category, city, sum(earned)::DECIMAL(28, 2) AS revenue,
       sum(orders)::BIGINT AS total_orders, first(product_name ORDER BY earned DESC, product_name) AS top_product
FROM products
GROUP BY ALL
