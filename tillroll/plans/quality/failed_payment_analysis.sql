-- uses: judged_rows, standardize_labels
SELECT l.payment_method, l.purchase_location AS channel, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failed_attempts,
       count(first_success) FILTER (status = 'failed') AS recovered_failures,
       failed_attempts - recovered_failures AS lone_failures, failed_attempts / attempts * 100 AS failure_pct
FROM judged_rows JOIN standardize_labels l USING (data_source, row_id)
WHERE row_id = first_copy
GROUP BY l.payment_method, l.purchase_location
