-- uses: build_flat_fact
SELECT *, row_number() OVER (ORDER BY revenue DESC, category) AS sort_order
FROM (SELECT category, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue FROM build_flat_fact GROUP BY ALL)
