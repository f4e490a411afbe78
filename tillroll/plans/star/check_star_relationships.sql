-- uses: publish_star_schema, dim_product, dim_date, dim_city
WITH sold AS (
    SELECT relationship, key_value, count(*) AS n, sum(revenue) AS revenue
    FROM (SELECT unnest(['product', 'date', 'city']) AS relationship,
                 unnest([product_id, date::VARCHAR, city]) AS key_value, revenue
          FROM publish_star_schema)
    GROUP BY ALL
), listed AS (
    SELECT relationship, key_value, count(*) AS n
    FROM (SELECT 'product' AS relationship, product_id AS key_value FROM dim_product
          UNION ALL SELECT 'date', date::VARCHAR FROM dim_date
          UNION ALL SELECT 'city', city FROM dim_city)
    GROUP BY ALL
)
SELECT coalesce(s.relationship, l.relationship) AS relationship, coalesce(s.key_value, l.key_value) AS key_value,
       CASE WHEN s.key_value IS NULL AND l.key_value IS NULL THEN 'null_key'
            WHEN l.n > 1 THEN 'repeated_key' WHEN l.n IS NULL THEN 'missing_key' END AS problem,
       coalesce(l.n, 0) AS dimension_rows, coalesce(s.n, 0) AS fact_rows,
       coalesce(s.revenue, 0)::DECIMAL(28, 2) AS revenue
FROM sold s FULL JOIN listed l ON s.relationship = l.relationship AND s.key_value IS NOT DISTINCT FROM l.key_value
WHERE problem IS NOT NULL
