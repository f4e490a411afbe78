-- uses: dashboard_sales
SELECT grouping(year) = 1 AS all_years, year, grouping(quarter) = 1 AS all_quarters, quarter,
       category, month, month_name, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM dashboard_sales
GROUP BY CUBE (year, quarter), category, month, month_name
