-- uses: priced_rows
SELECT * EXCLUDE (row_id, reason) FROM priced_rows WHERE reason IS DISTINCT FROM 'exact_duplicate' AND quantity > 0
