-- The outlet feed with its numbers read and its numeric ids as text.
-- uses: white_space
WITH stripped AS (
    SELECT *, trim(unit_price, (FROM white_space)) AS price_text, trim(units_sold, (FROM white_space)) AS units_text
    FROM outlet_feed
)
SELECT *,
       try_cast(regexp_extract(price_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS price,
       try_cast(regexp_extract(units_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS quantity,
       CASE WHEN isfinite(buyer_phone) THEN regexp_replace(buyer_phone::VARCHAR, '\.0$', '') END AS phone,
       CASE WHEN isfinite(sold_product_id) THEN regexp_replace(sold_product_id::VARCHAR, '\.0$', '') END AS product_id
FROM stripped
