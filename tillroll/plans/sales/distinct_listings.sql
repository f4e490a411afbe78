-- uses: dated_listings
SELECT min(row_id) AS row_id, count(*) AS copies, * EXCLUDE (row_id) FROM dated_listings GROUP BY ALL
