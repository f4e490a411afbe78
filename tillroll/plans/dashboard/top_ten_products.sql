-- uses: product_performance
SELECT all_cities, city, all_channels, channel,
       row_number() OVER (PARTITION BY all_cities, city, all_channels, channel ORDER BY revenue DESC, product_name)
           AS sort_order,
       product_name, revenue
FROM product_performance
QUALIFY sort_order <= 10
