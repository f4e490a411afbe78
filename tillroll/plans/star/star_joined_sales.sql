-- uses: dim_date, dim_city
SELECT s.data_source, s.row_id, p.product_name AS dim_product_name, p.category AS dim_category,
       p.price AS dim_standard_price, d.date, d.week_of_year, d.day_name, d.is_weekend, c.city_id, s.revenue
FROM build_flat_fact s
LEFT JOIN (FROM clean_product_details WHERE is_lookup) p USING (product_id)
LEFT JOIN dim_date d ON d.date = s.transaction_date_parsed
LEFT JOIN dim_city c USING (city)
