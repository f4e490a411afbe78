-- uses: build_flat_fact
SELECT transaction_year, transaction_month, transaction_month_name,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
       row_number() OVER (ORDER BY transaction_year, transaction_month) AS sort_order
FROM build_flat_fact
WHERE transaction_date_parsed IS NOT NULL
GROUP BY transaction_year, transaction_month, transaction_month_name
