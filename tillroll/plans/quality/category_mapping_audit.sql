-- uses: standardize_labels
SELECT DISTINCT r.category AS raw_category, l.category AS standardized_category
FROM raw_rows r JOIN standardize_labels l USING (data_source, row_id)
WHERE r.category IS NOT NULL
