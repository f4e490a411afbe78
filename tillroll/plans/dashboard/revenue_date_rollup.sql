-- uses: dashboard_sales
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       year, quarter, month, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM dashboard_sales
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
