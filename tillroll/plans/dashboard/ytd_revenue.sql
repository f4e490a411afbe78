-- uses: dashboard_sales, dim_date
WITH daily AS (
    SELECT grouping(category) = 1 AS all_categories, category, date, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM dashboard_sales
    WHERE date IS NOT NULL
    GROUP BY CUBE (category), date
), days AS (
    SELECT *, unnest((SELECT list(date) FROM dim_date)) AS date
    FROM (SELECT DISTINCT all_categories, category FROM daily)
)
SELECT d.*, revenue,
       (sum(revenue) OVER (PARTITION BY d.all_categories, d.category, year(d.date) ORDER BY d.date))::DECIMAL(28, 2)
           AS ytd_revenue
FROM days d
LEFT JOIN daily s
    ON s.all_categories = d.all_categories AND s.category IS NOT DISTINCT FROM d.category AND s.date = d.date
