-- uses: dashboard_sales
WITH settings AS (
    SELECT grouping(city) = 1 AS all_cities, city, grouping(channel) = 1 AS all_channels, channel,
           sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM dashboard_sales
    GROUP BY CUBE (city, channel)
    HAVING count(*) > 0
)
SELECT *,
       max(revenue) FILTER (channel = 'online') OVER (PARTITION BY all_cities, city) AS revenue_online,
       max(revenue) FILTER (channel = 'offline') OVER (PARTITION BY all_cities, city) AS revenue_offline,
       coalesce(revenue_online::DOUBLE / nullif(revenue, 0) * 100, 0) AS online_pct
FROM settings
