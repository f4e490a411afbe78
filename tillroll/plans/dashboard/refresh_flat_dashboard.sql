-- uses: reload_flat_csv
WITH sliced AS (
    SELECT unnest(['none', 'transaction_year', 'transaction_month_name', 'city', 'category_standard',
                   'payment_method']) AS slicer,
           unnest([NULL, transaction_year::VARCHAR, transaction_month_name, city, category_standard,
                   payment_method]) AS slicer_value,
           lpad(transaction_year::VARCHAR, 4, '0') AS year_label, *
    FROM reload_flat_csv
), labelled AS (
    SELECT unnest(['cards', 'category', 'city', 'channel', 'year', 'quarter', 'month', 'top_products']) AS visual,
           unnest([NULL, category_standard, city, purchase_location, year_label,
                   year_label || '-' || transaction_quarter,
                   year_label || '-' || lpad(transaction_month::VARCHAR, 2, '0'), product_name]) AS label, *
    FROM sliced
), totals AS (
    SELECT slicer, slicer_value, visual, label, sum(coalesce(revenue, 0))::DECIMAL(28, 2) AS revenue,
           if(visual = 'cards', count(DISTINCT [transaction_id]), NULL) AS distinct_transactions,
           if(visual = 'cards', count(DISTINCT [product_name]), NULL) AS distinct_products
    FROM labelled
    GROUP BY slicer, slicer_value, visual, label
)
SELECT * FROM totals
QUALIFY visual <> 'top_products'
     OR row_number() OVER (PARTITION BY slicer, slicer_value, visual ORDER BY revenue DESC, label NULLS LAST) <= 10
