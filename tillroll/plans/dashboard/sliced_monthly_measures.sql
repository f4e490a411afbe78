-- uses: dashboard_sales
WITH any_channel AS (
    FROM dashboard_sales WHERE category IN ('Electronics', 'Furniture') AND payment_method IN ('Card', 'Upi')
), offline AS (
    SELECT *, date_trunc('month', date) AS sold_in FROM any_channel WHERE channel = 'offline'
), measured AS (
    SELECT chosen AS month,
           (SELECT sum(revenue)::DECIMAL(28, 2) FROM offline WHERE sold_in = first_day) AS revenue,
           (SELECT count(transaction_id) FROM offline WHERE sold_in = first_day) AS total_orders,
           (SELECT sum(revenue)::DECIMAL(28, 2) FROM any_channel
            WHERE channel = 'online' AND year = 2025 AND month = chosen) AS revenue_online,
           (SELECT sum(revenue)::DECIMAL(28, 2) FROM offline WHERE year = 2025 AND month <= chosen) AS ytd_revenue,
           (SELECT sum(revenue) FROM offline WHERE sold_in = first_day - INTERVAL 1 MONTH) AS previous
    FROM (SELECT chosen, make_date(2025, chosen, 1) AS first_day FROM unnest([1, 2, 3, 10, 11, 12]) AS months(chosen))
)
SELECT * EXCLUDE (previous),
       coalesce((coalesce(revenue, 0) - previous)::DOUBLE / nullif(previous, 0) * 100, 0) AS growth_pct
FROM measured
