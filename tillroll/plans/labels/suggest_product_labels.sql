-- DuckDB measures distance in bytes, so each non-ASCII character is first replaced by one that no name has.
-- uses: raw_rows
WITH spellings AS (
    SELECT spelling, count(*) AS row_count, regexp_replace(spelling, '[^[:ascii:]]', '?', 'g') AS one_byte_each,
           ['Laptop', 'Phone', 'Shirt', 'Shoes', 'Dining Table', 'Mixer Grinder', 'Refrigerator', 'Microwave',
            'Sofa', 'TV'] AS names
    FROM (SELECT lower(trim(product_name, (FROM white_space))) AS spelling FROM raw_rows)
    WHERE spelling <> ''
    GROUP BY spelling
), measured AS (
    SELECT *, list_transform(names, lambda name: levenshtein(one_byte_each, lower(name))) AS distances,
           CASE WHEN list_min(distances) <= 2 THEN list_min(distances)::INTEGER END AS distance
    FROM spellings
    WHERE len(list_filter(names, lambda name: contains(spelling, lower(name)))) = 0
)
SELECT spelling, row_count, names[list_position(distances, distance)] AS suggested_label, distance FROM measured
