-- uses: ytd_revenue
WITH months AS (
    SELECT all_categories, category, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
           sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM ytd_revenue
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY all_categories, category ORDER BY year, month) AS previous_revenue,
       coalesce((coalesce(revenue, 0) - previous_revenue)::DOUBLE / nullif(previous_revenue, 0) * 100, 0) AS growth_pct
FROM months
