-- uses: raw_vs_clean, category_mapping_audit, date_parse_summary, null_analysis
SELECT 'raw_vs_clean' AS table_name, metric AS row_label,
       unnest(['retail_data1_raw', 'retail_data2_raw', 'final_combined']) AS cell_column,
       unnest([retail_data1_raw, retail_data2_raw, final_combined])::VARCHAR AS cell_value
FROM raw_vs_clean
UNION ALL
SELECT 'category_standardization', raw_category, 'standardized_category', standardized_category
FROM category_mapping_audit
UNION ALL
SELECT 'date_parse_summary', metric, 'value', value FROM date_parse_summary
UNION ALL
SELECT 'null_analysis', column_name, unnest(['null_count', 'null_percentage']),
       unnest([null_count::VARCHAR, null_percentage::VARCHAR])
FROM null_analysis
