-- uses: build_flat_fact
WITH sales AS (
    SELECT *, transaction_date_parsed AS date, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap,
           coalesce(sum(revenue) OVER (PARTITION BY customer_id, category_standard), 0) AS category_revenue
    FROM build_flat_fact
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS sale_count, count(DISTINCT transaction_id) AS distinct_orders,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, max(nullif(gap, 0))::INTEGER AS longest_gap_days,
       first(category_standard ORDER BY category_revenue DESC, category_standard)
           FILTER (category_standard IS NOT NULL) AS top_category
FROM sales
GROUP BY customer_id
