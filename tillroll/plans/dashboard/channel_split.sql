-- uses: dashboard_sales
SELECT grouping(year) = 1 AS all_years, year, grouping(category) = 1 AS all_categories, category,
       channel, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM dashboard_sales
GROUP BY CUBE (year, category), channel
