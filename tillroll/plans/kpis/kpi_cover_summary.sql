-- uses: headline_amounts
SELECT name AS kpi, printed AS value FROM headline_amounts WHERE name = 'Total Revenue'
UNION ALL SELECT 'Total Transactions', format('{:,}', count(*)) FROM build_flat_fact
UNION ALL SELECT 'Total Products', count(DISTINCT product_name)::VARCHAR FROM build_flat_fact
UNION ALL SELECT 'Total Cities', count(DISTINCT city)::VARCHAR FROM build_flat_fact
