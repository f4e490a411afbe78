-- uses: overview_cards, channel_share, revenue_by_month_name, top_ten_products, product_performance
-- uses: revenue_by_standard_category, city_summary, top_city_by_revenue, category_monthly_trend, category_city_matrix
WITH visuals(visual, row_count, unsliced) AS (
    SELECT 'overview_cards', count(*),
           sum(revenue) FILTER (all_years AND all_categories)
    FROM overview_cards
    UNION ALL
    SELECT 'channel_share', count(*),
           sum(revenue) FILTER (all_cities AND all_channels)
    FROM channel_share
    UNION ALL
    SELECT 'revenue_by_month_name', count(*),
           sum(revenue) FILTER (all_years AND all_categories)
    FROM revenue_by_month_name
    UNION ALL
    SELECT 'top_ten_products', count(*),
           sum(revenue) FILTER (all_cities AND all_channels)
    FROM top_ten_products
    UNION ALL
    SELECT 'product_performance', count(*),
           sum(revenue) FILTER (all_cities AND all_channels)
    FROM product_performance
    UNION ALL
    SELECT 'revenue_by_standard_category', count(*),
           sum(revenue) FILTER (all_cities AND all_channels)
    FROM revenue_by_standard_category
    UNION ALL
    SELECT 'city_summary', count(*),
           sum(revenue) FILTER (all_years AND all_categories)
    FROM city_summary
    UNION ALL
    SELECT 'top_city_by_revenue', count(*),
           sum(revenue) FILTER (all_years AND all_categories)
    FROM top_city_by_revenue
    UNION ALL
    SELECT 'category_monthly_trend', count(*),
           sum(revenue) FILTER (all_years AND all_quarters)
    FROM category_monthly_trend
    UNION ALL
    SELECT 'category_city_matrix', count(*),
           sum(revenue) FILTER (all_years AND all_quarters AND all_categories AND all_cities)
    FROM category_city_matrix
)
SELECT visual, row_count, coalesce(unsliced, 0)::DECIMAL(28, 2) AS unsliced_revenue FROM visuals
