-- uses: raw_rows
SELECT data_source, transaction_id, count(*) AS rows_seen,
       min(exported_at::DATE) FILTER (status = 'failed') AS first_failed_on,
       min(exported_at::DATE) FILTER (status = 'successful') AS first_success_on,
       CASE WHEN first_failed_on IS NOT NULL AND first_success_on IS NOT NULL THEN 'recovered'
            WHEN first_success_on IS NOT NULL THEN 'successful'
            WHEN first_failed_on IS NOT NULL THEN 'failed' ELSE 'open' END AS outcome
FROM raw_rows
WHERE transaction_id IS NOT NULL
GROUP BY data_source, transaction_id
