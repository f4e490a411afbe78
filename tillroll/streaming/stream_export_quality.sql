-- uses: parse_transaction_dates
SELECT data_source, date_trunc('week', exported_at)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (status = 'failed') AS failed_rows,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity_rows,
       count(*) FILTER (coalesce(price, 0) = 0) AS missing_price_rows,
       count(*) FILTER (date_kind = 'failed') AS bad_date_rows,
       count(*) FILTER (exported_at::DATE - transaction_date_parsed > 14) AS late_rows
FROM raw_rows JOIN parse_transaction_dates USING (data_source, row_id)
GROUP BY ALL
