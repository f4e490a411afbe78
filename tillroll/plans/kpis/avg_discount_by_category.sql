-- The percentage is worked out in whole millionths, so that a half is seen exactly.
-- uses: build_flat_fact
WITH sums AS (
    SELECT category, (sum(rate) * 1000000)::HUGEINT AS millionths, nullif(count(rate), 0) AS rates,
           abs(millionths) // (100 * rates) AS below, abs(millionths) % (100 * rates) AS remainder
    FROM (SELECT category, try_cast(discount::VARCHAR AS DECIMAL(28, 6)) AS rate FROM build_flat_fact)
    GROUP BY category
)
SELECT category, millionths / 1000000 / rates AS avg_discount,
       (sign(millionths) * (below + (remainder > 50 * rates OR remainder = 50 * rates AND below % 2 = 1)::INTEGER)
           * 0.01)::DECIMAL(18, 2) AS avg_discount_pct,
       row_number() OVER (ORDER BY category) AS sort_order
FROM sums
