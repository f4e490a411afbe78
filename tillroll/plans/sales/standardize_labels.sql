-- uses: raw_rows
WITH stripped AS (
    SELECT data_source, row_id, status,
           coalesce(lower(trim(category, (FROM white_space))), 'nan') AS code,
           coalesce(trim(product_name, (FROM white_space)), 'nan') AS name,
           coalesce(lower(trim(purchase_location, (FROM white_space))), 'nan') AS channel,
           coalesce(trim(payment_method, (FROM white_space)), 'nan') AS method
    FROM raw_rows
)
SELECT data_source, row_id,
       CASE WHEN code IN ('elec', 'electronics') THEN 'Electronics'
            WHEN code IN ('cloth', 'clothing') THEN 'Clothing'
            WHEN code IN ('furn', 'furniture') THEN 'Furniture'
            WHEN code IN ('home', 'home appliances') THEN 'Home Appliances'
            ELSE code END AS category,
       coalesce(
           list_filter(['Laptop', 'Phone', 'Shirt', 'Shoes', 'Dining Table', 'Mixer Grinder', 'Refrigerator',
                        'Microwave', 'Sofa', 'TV'], lambda known: contains(lower(name), lower(known)))[1],
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(name, '\pL+|\PL+')], '')
       ) AS product_name,
       channel AS purchase_location,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(method, '\pL+|\PL+')], '') AS payment_method,
       status AS payment_status
FROM stripped
