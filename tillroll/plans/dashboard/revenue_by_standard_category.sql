-- uses: dashboard_sales
SELECT grouping(city) = 1 AS all_cities, city, grouping(channel) = 1 AS all_channels, channel,
       category, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM dashboard_sales
GROUP BY CUBE (city, channel), category
