-- uses: raw_rows
WITH stripped AS (
    SELECT data_source, row_id, text,
           try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM (SELECT *, trim(transaction_date, (FROM white_space)) AS text FROM raw_rows)
), readings AS (
    SELECT data_source, row_id,
           CASE WHEN number = floor(number) AND number BETWEEN 1 AND 2958465
                THEN DATE '1899-12-30' + number::INTEGER END AS from_serial,
           CASE WHEN regexp_full_match(text, '\d\d?([-/])\d\d?[-/]\d{4}')
                THEN try_strptime(text, ['%m-%d-%Y', '%m/%d/%Y', '%d-%m-%Y', '%d/%m/%Y'])
                WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?')
                THEN try_strptime(regexp_extract(text, '[\d-]+'), '%Y-%m-%d')
                WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
                WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
                WHEN regexp_full_match(text, '[A-Za-z]{3} \d\d?, \d{4}') THEN try_strptime(text, '%b %d, %Y')
                WHEN regexp_full_match(text, '\d\d? [A-Za-z]{3} \d{4}') THEN try_strptime(text, '%d %b %Y')
           END::DATE AS from_text,
           coalesce(from_serial, CASE WHEN year(from_text) > 0 THEN from_text END) AS parsed
    FROM stripped
)
SELECT data_source, row_id,
       CASE WHEN from_serial IS NOT NULL THEN 'serial' WHEN parsed IS NULL THEN 'failed' ELSE 'string' END AS date_kind,
       parsed AS transaction_date_parsed, year(parsed)::INTEGER AS transaction_year,
       month(parsed)::INTEGER AS transaction_month, monthname(parsed) AS transaction_month_name,
       'Q' || quarter(parsed) AS transaction_quarter
FROM readings
