-- uses: build_flat_fact
SELECT count(*) AS sale_count, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce(sum(revenue) FILTER (payment_status = 'successful'), 0)::DECIMAL(28, 2) AS successful_revenue
FROM build_flat_fact
