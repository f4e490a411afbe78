-- The listings with NaN as null and the date that each one states.
-- uses: white_space
SELECT * EXCLUDE (text) REPLACE (if(isnan(list_price), NULL, list_price) AS list_price,
                                 if(isnan(stock_units), NULL, stock_units) AS stock_units),
       CASE WHEN contains(text, '0000') THEN NULL
            WHEN regexp_full_match(text, '\d\d?[-/]\d\d?[-/]\d{4}') THEN try_strptime(text, ['%d-%m-%Y', '%d/%m/%Y'])
            WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d') END::DATE AS own_date
FROM (SELECT *, trim(listed_date, (FROM white_space)) AS text FROM product_listings)
