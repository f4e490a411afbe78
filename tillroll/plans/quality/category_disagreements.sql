-- uses: build_flat_fact
SELECT category, category_standard, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM build_flat_fact
WHERE category IS DISTINCT FROM category_standard
GROUP BY ALL
