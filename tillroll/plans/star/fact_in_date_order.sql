-- uses: build_flat_fact
SELECT data_source, row_id,
       row_number() OVER (ORDER BY transaction_date_parsed NULLS LAST, data_source, row_id) AS sort_order,
       transaction_date_parsed AS date, transaction_id, revenue
FROM build_flat_fact
