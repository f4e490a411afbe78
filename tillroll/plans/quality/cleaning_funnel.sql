-- uses: judged_rows, feed_names
SELECT data_source, count(row_id) AS rows_in,
       count(*) FILTER (reason = 'exact_duplicate') AS duplicates_removed,
       count(*) FILTER (reason = 'payment_conflict') AS conflicts_removed,
       count(*) FILTER (reason = 'invalid_quantity') AS bad_quantity_removed,
       count(row_id) FILTER (reason IS NULL) AS rows_out
FROM feed_names LEFT JOIN judged_rows USING (data_source)
GROUP BY data_source
