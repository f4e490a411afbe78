"""Standardise labels using a rules table instead of the built-in vocabulary.

Category rules use exact matching and product rules use substring matching. Both sides are trimmed and
lower-cased, all characters are treated as literals, and the lowest ``rule_id`` takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import lower_text, map_keywords, title_text
from tillroll.operators.dedupe import keep_first_per_key
from tillroll.operators.joins import join_lookup

# Maximum number of product rules to collect and inline as an expression. Larger rule sets use a join.
MAX_INLINE_RULES = 200


def apply_rules(
    df: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Relabel ``category`` and ``product_name``, and add ``category_rule_id`` and ``product_rule_id``.

    Unmatched categories are lower-cased and unmatched names are title-cased. Nulls are preserved.
    """
    product_rules = get_effective_rules(rules, "product_name")
    collected_rules = product_rules.orderBy("rule_id").take(max_inline_rules + 1)
    keyed = df.withColumns(
        {
            "_category": lower_text("category"),
            "_name_key": F.sha2(F.lower("product_name"), 256),
        }
    )
    if len(collected_rules) <= max_inline_rules:
        first_rule_id = map_keywords(
            "product_name", [(rule.text, rule.rule_id) for rule in collected_rules]
        )
        matched = keyed.withColumn("product_rule_id", first_rule_id.cast("bigint"))
    else:
        names = keyed.select(
            "_name_key", F.lower("product_name").alias("name")
        ).distinct()
        matched = join_lookup(
            keyed, _match_first_rule_per_name(names, product_rules), ["_name_key"]
        )

    product_labels = product_rules.selectExpr(
        "rule_id AS product_rule_id", "new_label AS _product_label"
    )
    category_labels = get_effective_rules(rules, "category").selectExpr(
        "text AS _category",
        "rule_id AS category_rule_id",
        "new_label AS _category_label",
    )
    labelled = join_lookup(
        join_lookup(matched, product_labels, ["product_rule_id"]),
        category_labels,
        ["_category"],
    )
    labels = {
        "category": F.coalesce("_category_label", "_category"),
        "product_name": F.coalesce("_product_label", title_text("product_name")),
    }
    return labelled.withColumns(labels).drop(
        "_category", "_name_key", "_category_label", "_product_label"
    )


def get_effective_rules(rules: DataFrame, column: str) -> DataFrame:
    """Return the highest-priority rule per match ``text`` for ``column``, ignoring blank text and null labels."""
    column_rules = rules.filter(
        (F.col("applies_to") == column) & F.isnotnull("new_label")
    )
    normalized = column_rules.select(
        lower_text("match_text").alias("text"), "rule_id", "new_label"
    ).filter("text <> ''")
    return keep_first_per_key(normalized, ["text"], ["rule_id"])


def _match_first_rule_per_name(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the lowest matching ``rule_id`` per name without cross joining names and rules.

    Each name is exploded into substrings of every distinct rule length, which are joined on the rule text.
    Substrings are keyed by a hash of the name to avoid repeating a very long name on every row.
    """
    rule_lengths = rules.selectExpr("collect_set(length(text)) AS widths")
    substrings = (
        join_lookup(names, rule_lengths, [])
        .selectExpr(
            "_name_key",
            "name",
            "explode(filter(widths, width -> width <= length(name))) AS width",
        )
        .selectExpr("*", "explode(sequence(1, length(name) - width + 1)) AS start")
        .selectExpr("_name_key", "substring(name, start, width) AS text")
    )
    matches = join_lookup(substrings, rules.drop("new_label"), ["text"])
    return matches.groupBy("_name_key").agg(F.min("rule_id").alias("product_rule_id"))
