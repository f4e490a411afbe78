-- uses: dashboard_sales
SELECT grouping(city) = 1 AS all_cities, city, grouping(channel) = 1 AS all_channels, channel,
       product_name, sum(revenue)::DECIMAL(28, 2) AS revenue, count(transaction_id) AS total_orders,
       avg(rate)::DOUBLE AS avg_discount
FROM dashboard_sales
GROUP BY CUBE (city, channel), product_name
