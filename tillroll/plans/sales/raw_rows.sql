-- Both feeds stacked, with NaN as null and each row's tidied status.
-- uses: white_space
SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(quantity), NULL, quantity) AS quantity,
                  if(isnan(discount), NULL, discount) AS discount),
       coalesce(lower(trim(payment_status, (FROM white_space))), 'nan') AS status
FROM (SELECT 'retail_data1' AS data_source, * FROM retail_data1
      UNION ALL BY NAME
      SELECT 'retail_data2' AS data_source, * FROM retail_data2)
