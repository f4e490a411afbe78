-- uses: raw_rows
WITH rules AS (
    SELECT rule_id, applies_to, new_label, lower(trim(match_text, (FROM white_space))) AS text
    FROM label_rules
    WHERE new_label IS NOT NULL AND trim(match_text, (FROM white_space)) <> ''
), stripped AS (
    SELECT data_source, row_id, lower(trim(category, (FROM white_space))) AS code,
           trim(product_name, (FROM white_space)) AS name
    FROM raw_rows
), matched AS (
    SELECT *, (SELECT min(rule_id) FROM rules WHERE applies_to = 'category' AND text = code) AS category_rule_id,
           (SELECT min(rule_id) FROM rules WHERE applies_to = 'product_name' AND contains(lower(name), text))
               AS product_rule_id
    FROM stripped
)
SELECT data_source, row_id, coalesce(c.new_label, code) AS category, category_rule_id,
       coalesce(
           p.new_label,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(name, '\pL+|\PL+')], '')
       ) AS product_name,
       product_rule_id
FROM matched
LEFT JOIN rules c ON c.rule_id = category_rule_id
LEFT JOIN rules p ON p.rule_id = product_rule_id
