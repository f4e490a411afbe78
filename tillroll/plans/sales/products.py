"""Clean the product master and build the lookup table used to price sales, with one row per product."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_text, title_text
from tillroll.operators.dedupe import drop_exact_duplicates, keep_first_per_key
from tillroll.operators.joins import broadcast_if_fits, join_lookup
from tillroll.operators.median import exact_medians
from tillroll.plans.sales.sheets import clean_sheet
from tillroll.session import checkpoint

# Placeholder for a name or category that is missing from a row of the product sheet.
MISSING_PRODUCT_LABEL = "Nan"


def clean_products(products: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Apply ``clean_sheet`` to a product sheet. A product id may still have multiple rows."""
    return clean_sheet(products, scope=scope, missing_text=MISSING_PRODUCT_LABEL)


def select_lookup_rows(cleaned: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the first cleaned row for each non-null product id, so that joins from sales cannot fan out."""
    return keep_first_per_key(
        cleaned.filter("product_id IS NOT NULL"), [*scope, "product_id"], ["row_id"]
    )


def flag_lookup_rows(cleaned: DataFrame) -> DataFrame:
    """Add an ``is_lookup`` flag that is true for the rows ``select_lookup_rows`` would return."""
    first_row_ids = cleaned.groupBy("product_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    is_lookup = F.expr("product_id IS NOT NULL AND row_id = first_row_id")
    return (
        join_lookup(cleaned, first_row_ids, ["product_id"])
        .withColumn("is_lookup", is_lookup)
        .drop("first_row_id")
    )


def build_product_lookup(
    products: DataFrame, scope: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Build a lookup of ``category_standard`` and ``standard_price`` by product id from a conformed product sheet.

    The values match ``select_lookup_rows``, but only the first row per id is cleaned. The sheet is read once,
    eagerly: the two median passes and the first-row selection share a checkpoint of its deduplicated rows.
    Set ``stored`` to also checkpoint the lookup, for jobs that reuse it across many batches.
    """
    deduplicated = drop_exact_duplicates(
        products, products.drop("row_id").columns, "row_id"
    )
    deduplicated = checkpoint(
        deduplicated.select(*scope, _stripped_id(), "row_id", "category", "price")
    )
    medians = exact_medians(deduplicated, ["price"], scope)
    first_rows = keep_first_per_key(
        deduplicated.filter("product_id IS NOT NULL"),
        [*scope, "product_id"],
        ["row_id"],
    )
    lookup = join_lookup(first_rows, medians, scope).select(
        *scope, "product_id", *_standard_values()
    )
    return broadcast_if_fits(
        checkpoint(lookup) if stored else lookup, measured=deduplicated
    )


@cache
def _stripped_id() -> Column:
    return strip_text("product_id").alias("product_id")


@cache
def _standard_values() -> tuple[Column, Column]:
    return (
        title_text("category", MISSING_PRODUCT_LABEL).alias("category_standard"),
        F.abs(F.coalesce("price", "median_price")).alias("standard_price"),
    )
