-- uses: build_flat_fact
WITH counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) AS "\0" FROM build_flat_fact)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
), shares AS (
    SELECT *, null_count * 10000 // sales AS below, null_count * 10000 % sales * 2 AS twice_remainder
    FROM (SELECT *, (SELECT nullif(count(*), 0) FROM build_flat_fact) AS sales FROM counts)
)
SELECT column_name, null_count,
       ((below + (twice_remainder > sales OR twice_remainder = sales AND below % 2 = 1)::INTEGER) * 0.01)
           ::DECIMAL(18, 2) AS null_percentage
FROM shares
