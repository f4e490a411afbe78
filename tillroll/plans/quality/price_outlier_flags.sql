-- uses: clean_transactions
WITH usual AS (
    SELECT product_id, list(price ORDER BY price) AS prices, len(prices) AS n,
           (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS median_price
    FROM clean_transactions
    WHERE price > 0
    GROUP BY product_id
)
SELECT data_source, row_id, product_id, price, median_price,
       CASE WHEN price < 0 THEN 'negative'
            WHEN n >= 5 AND price > 3 * median_price THEN 'high'
            WHEN n >= 5 AND 3 * price < median_price THEN 'low' END AS flag
FROM clean_transactions LEFT JOIN (SELECT * EXCLUDE (prices) FROM usual) USING (product_id)
WHERE product_id IS NOT NULL AND price <> 0 AND flag IS NOT NULL
