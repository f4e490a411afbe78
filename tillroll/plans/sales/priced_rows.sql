-- Every raw row as it would be in the flat fact, with the reason, if any, for which it isn't there.
-- uses: judged_rows, standardize_labels, parse_transaction_dates, impute_missing_prices, mask_contact_details
SELECT row_id, r.transaction_id, r.customer_id, r.customer_name, r.product_id, l.product_name, l.category, p.price,
       r.quantity, r.discount, r.transaction_date, r.city, l.purchase_location, l.payment_method, l.payment_status,
       d.transaction_date_parsed, d.transaction_year, d.transaction_month, d.transaction_month_name,
       d.transaction_quarter, m.email_masked, m.phone_masked, data_source, p.category_standard, p.standard_price,
       try_cast(try_cast(round_even(
           coalesce(p.price, 0) * coalesce(r.quantity, 0) * (1 - coalesce(r.discount, 0)) * 100, 0
       ) AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS revenue,
       r.reason
FROM judged_rows r
JOIN standardize_labels l USING (data_source, row_id)
JOIN parse_transaction_dates d USING (data_source, row_id)
JOIN impute_missing_prices p USING (data_source, row_id)
JOIN mask_contact_details m USING (data_source, row_id)
