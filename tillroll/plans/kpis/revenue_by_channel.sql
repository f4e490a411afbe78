-- uses: build_flat_fact
SELECT *, row_number() OVER (ORDER BY channel) AS sort_order
FROM (SELECT purchase_location AS channel, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
      FROM build_flat_fact GROUP BY ALL)
