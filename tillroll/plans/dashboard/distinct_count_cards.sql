-- uses: dashboard_sales
WITH sliced AS (
    SELECT unnest(['none', 'transaction_year', 'transaction_month_name', 'city', 'category_standard',
                   'payment_method']) AS slicer,
           unnest([NULL, year::VARCHAR, month_name, city, category, payment_method]) AS slicer_value, *
    FROM dashboard_sales
)
SELECT slicer, slicer_value, sum(revenue)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT [transaction_id]) AS distinct_transactions, count(DISTINCT product_name) AS distinct_products
FROM sliced
GROUP BY ALL
