-- uses: clean_transactions
SELECT row_number() OVER (ORDER BY city) AS city_id, city FROM clean_transactions WHERE city IS NOT NULL GROUP BY city
