-- uses: dashboard_sales
SELECT grouping(year) = 1 AS all_years, year, grouping(quarter) = 1 AS all_quarters, quarter,
       grouping(category) = 1 AS all_categories, category, grouping(city) = 1 AS all_cities, city,
       sum(revenue)::DECIMAL(28, 2) AS revenue
FROM dashboard_sales
GROUP BY CUBE (year, quarter, category, city)
HAVING count(*) > 0
