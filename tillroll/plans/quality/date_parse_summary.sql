-- uses: build_flat_fact
WITH raw AS (
    SELECT regexp_full_match(trim(transaction_date, (FROM white_space)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AS is_number
    FROM raw_rows
)
SELECT 'Dates parsed from Excel serial format' AS metric, count(*)::VARCHAR AS value FROM raw WHERE is_number
UNION ALL
SELECT 'Dates parsed from MM-DD-YYYY string format', count(*)::VARCHAR FROM raw WHERE NOT is_number
UNION ALL
SELECT 'Failed date parses (NaT)', count(*)::VARCHAR FROM build_flat_fact WHERE transaction_date_parsed IS NULL
UNION ALL
SELECT 'Date range (min to max)',
       coalesce(min(transaction_date_parsed) || ' to ' || max(transaction_date_parsed), 'N/A to N/A')
FROM build_flat_fact
