-- uses: build_flat_fact
SELECT transaction_year, transaction_month, category_standard, count(*) AS sale_count,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM build_flat_fact
GROUP BY ALL
