-- uses: revenue_by_category, revenue_by_city, revenue_by_month, revenue_by_product, revenue_by_payment_method
-- uses: revenue_by_channel, avg_discount_by_category, orders_by_city
WITH revenues(table_name, label, amount, sort_order) AS (
    SELECT 'revenue_by_category', * FROM revenue_by_category
    UNION ALL SELECT 'revenue_by_city', * FROM revenue_by_city
    UNION ALL SELECT 'top_products_by_revenue', * FROM revenue_by_product
    UNION ALL SELECT 'revenue_by_payment_method', * FROM revenue_by_payment_method
    UNION ALL SELECT 'revenue_by_channel', * FROM revenue_by_channel
    UNION ALL SELECT 'revenue_by_month', printf('%04d-%02d', transaction_year, transaction_month), revenue, sort_order
              FROM revenue_by_month
)
SELECT table_name, label, amount,
       CASE WHEN amount < 0 THEN '-Rs.' ELSE 'Rs.' END || reverse(array_to_string(
           regexp_extract_all(reverse(abs(amount)::VARCHAR), '\d\d\.\d{1,3}|\d\d?'), ',')) AS display_value,
       sort_order
FROM revenues
UNION ALL
SELECT 'avg_discount_by_category', category, avg_discount_pct, avg_discount_pct || '%', sort_order
FROM avg_discount_by_category
UNION ALL
SELECT 'total_orders_by_city', city, total_orders::DECIMAL(28, 2), format('{:,}', total_orders), sort_order
FROM orders_by_city
