-- uses: kpi_cover_summary, publish_kpi_tables, publish_quality_report
-- uses: publish_star_schema, dim_product, dim_date, dim_city, kpi_executive_summary
WITH published(output_group, table_name, row_count, revenue_total) AS (
    SELECT 'flat', 'flat_fact', count(*), coalesce(sum(revenue), 0) FROM build_flat_fact
    UNION ALL
    SELECT 'kpi', 'summary', count(*), NULL FROM kpi_cover_summary
    UNION ALL
    SELECT 'kpi', 'revenue_by_category', count(*), coalesce(sum(revenue), 0) FROM revenue_by_category
    UNION ALL
    SELECT 'kpi', 'revenue_by_city', count(*), coalesce(sum(revenue), 0) FROM revenue_by_city
    UNION ALL
    SELECT 'kpi', 'revenue_by_month', count(*), coalesce(sum(revenue), 0) FROM revenue_by_month
    UNION ALL
    SELECT 'kpi', 'top_products_by_revenue', count(*), coalesce(sum(revenue), 0) FROM revenue_by_product
    UNION ALL
    SELECT 'kpi', 'revenue_by_payment_method', count(*), coalesce(sum(revenue), 0) FROM revenue_by_payment_method
    UNION ALL
    SELECT 'kpi', 'revenue_by_channel', count(*), coalesce(sum(revenue), 0) FROM revenue_by_channel
    UNION ALL
    SELECT 'kpi', 'avg_discount_by_category', count(*), NULL FROM avg_discount_by_category
    UNION ALL
    SELECT 'kpi', 'total_orders_by_city', count(*), NULL FROM orders_by_city
    UNION ALL
    SELECT 'star', 'fact_transactions', count(*), coalesce(sum(revenue), 0) FROM publish_star_schema
    UNION ALL
    SELECT 'star', 'dim_product', count(*), NULL FROM dim_product
    UNION ALL
    SELECT 'star', 'dim_date', count(*), NULL FROM dim_date
    UNION ALL
    SELECT 'star', 'dim_city', count(*), NULL FROM dim_city
    UNION ALL
    SELECT 'star', 'kpi_summary', count(*), NULL FROM kpi_executive_summary
    UNION ALL
    SELECT 'quality', 'raw_vs_clean', count(*), NULL FROM raw_vs_clean
    UNION ALL
    SELECT 'quality', 'category_standardization', count(*), NULL FROM category_mapping_audit
    UNION ALL
    SELECT 'quality', 'date_parse_summary', count(*), NULL FROM date_parse_summary
    UNION ALL
    SELECT 'quality', 'null_analysis', count(*), NULL FROM null_analysis
)
SELECT * REPLACE (revenue_total::DECIMAL(28, 2) AS revenue_total) FROM published
