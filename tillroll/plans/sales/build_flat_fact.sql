-- uses: priced_rows
SELECT * EXCLUDE (reason) FROM priced_rows WHERE reason IS NULL
