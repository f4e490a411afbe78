-- uses: clean_product_details
SELECT DISTINCT product_id, product_name, category, price AS standard_price FROM clean_product_details
