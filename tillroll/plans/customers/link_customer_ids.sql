-- uses: raw_rows
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, (FROM white_space))) AS address
    FROM raw_rows
    WHERE customer_id IS NOT NULL AND contains(email, '@')
), firsts AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS first_id FROM addresses
), links(one, other) AS (
    SELECT customer_id, first_id FROM firsts UNION SELECT first_id, customer_id FROM firsts
), reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM raw_rows WHERE customer_id IS NOT NULL
    UNION
    SELECT origin, other FROM reached JOIN links ON one = customer_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
