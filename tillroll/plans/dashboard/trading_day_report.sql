-- uses: dashboard_sales, dim_date
WITH daily AS (
    SELECT grouping(year) = 1 AS all_years, year, grouping(category) = 1 AS all_categories, category, date,
           sum(revenue) AS sold, count(transaction_id) AS orders
    FROM dashboard_sales
    WHERE date IS NOT NULL
    GROUP BY CUBE (year, category), date
), days AS (
    SELECT s.*, d.date, unnest(['week_of_year', 'day_name', 'is_weekend']) AS attribute,
           unnest([d.week_of_year::VARCHAR, d.day_name, d.is_weekend::VARCHAR]) AS label
    FROM (SELECT DISTINCT all_years, year, all_categories, category FROM daily) s
    JOIN dim_date d ON s.all_years OR s.year = d.year
)
SELECT d.all_years, d.year, d.all_categories, d.category, attribute, label, count(*) AS calendar_days,
       count(s.date) AS trading_days, coalesce(sum(sold), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(orders), 0)::BIGINT AS total_orders, coalesce(sum(sold), 0)::DOUBLE / count(*) AS revenue_per_day
FROM days d
LEFT JOIN daily s ON s.date = d.date AND s.all_years = d.all_years AND s.all_categories = d.all_categories
                 AND s.category IS NOT DISTINCT FROM d.category
GROUP BY ALL
