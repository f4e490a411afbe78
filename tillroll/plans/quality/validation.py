"""Schema and row-level validation of raw feeds before processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import nan_to_null
from tillroll.functions.text import equals_normalized, strip_text
from tillroll.operators.joins import join_lookup
from tillroll.operators.reshape import union_sources
from tillroll.plans.sales.cleaning import has_status, is_positive
from tillroll.plans.sales.fact import sale_date
from tillroll.schema import (
    FAILED,
    FEED_COLUMNS,
    OFFLINE,
    ONLINE,
    PRODUCT_COLUMNS,
    PRODUCTS,
    SUCCESSFUL,
)
from tillroll.sources.publish import write_table
from tillroll.sources.tables import check_schema

PASSED, QUARANTINED = "passed", "quarantined"


def add_rule_violations(
    feeds: Mapping[str, DataFrame], products: DataFrame
) -> DataFrame:
    """Check the input schemas, union the raw feeds and add a ``broken_rules`` array of each row's violations."""
    for name, feed in feeds.items():
        check_schema(feed, FEED_COLUMNS, name)
    check_schema(products, PRODUCT_COLUMNS, PRODUCTS)
    known_products = products.select(
        strip_text("product_id").alias("product_id"), F.lit(True).alias("is_known")
    )
    rules = {
        "missing_transaction_id": strip_text("transaction_id", null_as="") == "",
        "unknown_product": F.isnull("is_known"),
        "bad_quantity": ~is_positive("quantity"),
        "bad_price": ~is_positive("price"),
        "bad_discount": ~nan_to_null("discount").between(0, 1),
        "bad_date": sale_date().isNull(),
        "bad_status": ~(has_status(SUCCESSFUL) | has_status(FAILED)),
        "bad_channel": ~(
            equals_normalized("purchase_location", ONLINE)
            | equals_normalized("purchase_location", OFFLINE)
        ),
    }
    violations = F.array_compact(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    joined = join_lookup(
        union_sources(feeds),
        known_products.filter("product_id IS NOT NULL").distinct(),
        ["product_id"],
    )
    return joined.withColumn("broken_rules", violations).drop("is_known")


def write_validation_results(validated: DataFrame, path: str) -> DataFrame:
    """Write each row once, in one pass, under ``verdict=passed`` or ``verdict=quarantined``; return the latter.

    The rows are still raw, so the path needs the same protection as the feeds.
    """
    verdict = F.when(F.size("broken_rules") == 0, PASSED).otherwise(QUARANTINED)
    written = write_table(validated.withColumn("verdict", verdict), path, ["verdict"])
    return written.filter(F.col("verdict") == QUARANTINED).drop("verdict")
