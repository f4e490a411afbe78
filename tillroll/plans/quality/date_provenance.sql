-- uses: clean_transactions, parse_transaction_dates, feed_names
SELECT data_source, count(*) FILTER (date_kind = 'serial') AS serial_count,
       count(*) FILTER (date_kind = 'string') AS string_count, count(*) FILTER (date_kind = 'failed') AS failed_count,
       min(transaction_date_parsed) AS first_date, max(transaction_date_parsed) AS last_date
FROM feed_names
LEFT JOIN (FROM parse_transaction_dates SEMI JOIN clean_transactions USING (data_source, row_id)) USING (data_source)
GROUP BY data_source
