-- uses: raw_rows
SELECT data_source, row_id, customer_id, customer_name,
       sha256(coalesce(lower(trim(email, (FROM white_space))), '<null>')) AS email_masked,
       'XXXXXX' || CASE WHEN length(digits) > 4 THEN right(digits, 4) ELSE '' END AS phone_masked
FROM (SELECT *, regexp_replace(phone, '\P{Nd}', '', 'g') AS digits FROM raw_rows)
