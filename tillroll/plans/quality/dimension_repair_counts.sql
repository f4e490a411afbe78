-- uses: distinct_listings
WITH products AS (
    SELECT *, coalesce(price, median(price) OVER ()) AS filled_price
    FROM (SELECT product_id, product_name, category, if(isnan(price), NULL, price) AS price, count(*) AS copies
          FROM product_details GROUP BY ALL)
), listings AS (
    SELECT *, coalesce(list_price, median(list_price) OVER ()) AS filled_price,
           coalesce(stock_units, median(stock_units) OVER ()) AS filled_stock
    FROM distinct_listings
), sheets(table_name, kept, dropped, names, present, negative) AS (
    SELECT 'product_details', count(*), sum(copies - 1), ['product_id', 'product_name', 'category', 'price'],
           [count(product_id), count(product_name), count(category), count(price)],
           [0, 0, 0, count(*) FILTER (filled_price < 0)]
    FROM products
    UNION ALL
    SELECT 'product_listings', count(*), sum(copies - 1),
           ['product_id', 'outlet_name', 'region', 'listing_type', 'listing_status', 'listed_date', 'list_price',
            'stock_units', 'remark'],
           [count(product_id), count(outlet_name), count(region), count(listing_type), count(listing_status),
            count(own_date), count(list_price), count(stock_units), count(remark)],
           [0, 0, 0, 0, 0, 0, count(*) FILTER (filled_price < 0), count(*) FILTER (filled_stock < 0), 0]
    FROM listings
)
SELECT table_name, unnest(names) AS column_name, coalesce(dropped, 0)::BIGINT AS duplicates_dropped,
       kept - unnest(present) AS missing_values, unnest(negative) AS negatives_corrected
FROM sheets
