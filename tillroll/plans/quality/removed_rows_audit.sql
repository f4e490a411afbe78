-- uses: judged_rows
SELECT data_source, row_id, transaction_id, reason,
       CASE reason WHEN 'exact_duplicate' THEN first_copy WHEN 'payment_conflict' THEN first_success END AS displaced_by
FROM judged_rows
WHERE reason IS NOT NULL
