-- uses: parse_transaction_dates, clean_product_details
WITH checked AS (
    SELECT data_source, row_id, unnest([
        CASE WHEN coalesce(trim(transaction_id, (FROM white_space)), '') = '' THEN 'missing_transaction_id' END,
        CASE WHEN NOT EXISTS (FROM clean_product_details p WHERE p.product_id = r.product_id)
             THEN 'unknown_product' END,
        CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' END,
        CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN discount < 0 OR discount > 1 THEN 'bad_discount' END,
        CASE WHEN date_kind = 'failed' THEN 'bad_date' END,
        CASE WHEN status NOT IN ('successful', 'failed') THEN 'bad_status' END,
        CASE WHEN coalesce(lower(trim(purchase_location, (FROM white_space))), '') NOT IN ('online', 'offline')
             THEN 'bad_channel' END]) AS rule
    FROM raw_rows r JOIN parse_transaction_dates USING (data_source, row_id)
)
SELECT * FROM checked WHERE rule IS NOT NULL
