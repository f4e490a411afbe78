-- uses: white_space
WITH kept AS (
    SELECT min(row_id) AS row_id, product_id, product_name, category, if(isnan(price), NULL, price) AS price
    FROM product_details
    GROUP BY ALL
), stripped AS (
    SELECT row_id, trim(product_id, (FROM white_space)) AS product_id,
           coalesce(trim(product_name, (FROM white_space)), 'nan') AS name,
           coalesce(trim(category, (FROM white_space)), 'nan') AS label,
           abs(coalesce(price, (SELECT median(price) FROM kept))) AS price
    FROM kept
)
SELECT row_id, product_id,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(name, '\pL+|\PL+')], '') AS product_name,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(label, '\pL+|\PL+')], '') AS category,
       price, product_id IS NOT NULL AND row_id = min(row_id) OVER (PARTITION BY product_id) AS is_lookup
FROM stripped
