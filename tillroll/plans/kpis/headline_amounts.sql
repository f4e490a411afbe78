-- Total revenue and revenue per sale, printed in Indian grouping.
-- uses: total_revenue
WITH amounts AS (
    SELECT 'Total Revenue' AS name, total_revenue AS amount FROM total_revenue
    UNION ALL
    SELECT 'Avg Revenue per Transaction',
           coalesce(((abs(total_revenue) * 200)::HUGEINT + sale_count) // nullif(2 * sale_count, 0), 0)
               * sign(total_revenue) * 0.01
    FROM total_revenue
)
SELECT name,
       CASE WHEN amount < 0 THEN '-Rs.' ELSE 'Rs.' END || reverse(array_to_string(
           regexp_extract_all(reverse(abs(amount)::VARCHAR), '\d\d\.\d{1,3}|\d\d?'), ',')) AS printed
FROM amounts
