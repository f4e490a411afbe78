-- uses: build_flat_fact
WITH booked AS (
    SELECT data_source, transaction_id, count(*) AS sales, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS amount,
           bool_or(payment_status = 'successful') AS succeeded, bool_or(payment_status = 'failed') AS failed,
           coalesce(sum(revenue) FILTER (payment_status = 'failed'), 0) AS failed_amount
    FROM build_flat_fact
    GROUP BY ALL
)
SELECT transaction_id, a.sales AS sales_1, b.sales AS sales_2, a.amount AS revenue_1, b.amount AS revenue_2,
       CASE WHEN a.succeeded AND b.failed OR b.succeeded AND a.failed THEN 'status_conflict'
            WHEN a.amount <> b.amount THEN 'amount_differs' ELSE 'double_counted' END AS verdict,
       CASE WHEN verdict = 'status_conflict' THEN a.failed_amount + b.failed_amount ELSE 0 END::DECIMAL(28, 2)
           AS superseded_revenue
FROM booked a JOIN booked b USING (transaction_id)
WHERE a.data_source = 'retail_data1' AND b.data_source = 'retail_data2'
