-- uses: priced_rows
WITH earlier AS (
    SELECT data_source, row_id, true AS was_sale
    FROM judged_rows
    WHERE exported_at < TIMESTAMP '2026-01-01'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY data_source, first_copy) AND quantity > 0
        AND NOT (status = 'failed' AND bool_or(status = 'successful') OVER (PARTITION BY data_source, transaction_id))
)
SELECT transaction_year, transaction_month,
       coalesce(sum(revenue) FILTER (was_sale), 0)::DECIMAL(28, 2) AS earlier_revenue,
       count(*) FILTER (was_sale IS NULL) AS added_sales,
       coalesce(sum(revenue) FILTER (was_sale IS NULL), 0)::DECIMAL(28, 2) AS added_revenue,
       count(reason) AS withdrawn_sales,
       coalesce(sum(revenue) FILTER (reason IS NOT NULL), 0)::DECIMAL(28, 2) AS withdrawn_revenue,
       coalesce(sum(revenue) FILTER (reason IS NULL), 0)::DECIMAL(28, 2) AS current_revenue
FROM priced_rows LEFT JOIN earlier USING (data_source, row_id)
WHERE was_sale OR reason IS NULL
GROUP BY ALL
