-- uses: clean_transactions, standardize_labels
WITH labels AS (
    SELECT data_source,
           unnest(['category_raw', 'category', 'product_name', 'purchase_location', 'payment_method',
                   'payment_status']) AS field,
           unnest([c.category, l.category, l.product_name, l.purchase_location, l.payment_method,
                   l.payment_status]) AS value
    FROM clean_transactions c JOIN standardize_labels l USING (data_source, row_id)
)
SELECT *, row_number() OVER (PARTITION BY data_source, field ORDER BY value) AS sort_order
FROM (SELECT DISTINCT * FROM labels WHERE value IS NOT NULL)
