-- uses: build_flat_fact
WITH days AS (
    SELECT unnest(generate_series(min(transaction_date_parsed), max(transaction_date_parsed), INTERVAL 1 DAY))::DATE
               AS date
    FROM build_flat_fact
)
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, monthname(date) AS month_name,
       'Q' || quarter(date) AS quarter, week(date)::INTEGER AS week_of_year, isodow(date)::INTEGER AS day_of_week,
       dayname(date) AS day_name, isodow(date) > 5 AS is_weekend
FROM days
