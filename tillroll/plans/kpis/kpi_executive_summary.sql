-- uses: headline_amounts, revenue_by_city, revenue_by_product
SELECT name AS kpi_name, printed AS kpi_value FROM headline_amounts
UNION ALL SELECT 'Total Transactions', format('{:,}', count(*)) FROM build_flat_fact
UNION ALL SELECT 'Total Unique Customers', format('{:,}', count(DISTINCT customer_id)) FROM build_flat_fact
UNION ALL SELECT 'Top Category by Revenue', coalesce((
    SELECT category_standard FROM build_flat_fact WHERE category_standard IS NOT NULL
    GROUP BY category_standard ORDER BY coalesce(sum(revenue), 0) DESC, category_standard LIMIT 1), 'N/A')
UNION ALL SELECT 'Top City by Revenue', coalesce((SELECT city FROM revenue_by_city WHERE sort_order = 1), 'N/A')
UNION ALL SELECT 'Top Product by Revenue',
                 coalesce((SELECT product FROM revenue_by_product WHERE sort_order = 1), 'N/A')
