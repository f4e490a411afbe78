"""Per-feed data quality metrics for the sales preparation stages."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_parse_method
from tillroll.operators.joins import join_lookup
from tillroll.operators.reshape import create_values_table
from tillroll.plans.sales.cleaning import INVALID_QUANTITY, PAYMENT_CONFLICT
from tillroll.schema import FEEDS

log = logging.getLogger(__name__)


def aggregate_per_feed(
    df: DataFrame, sources: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row of aggregates per feed. Numeric aggregates are 0 for empty feeds."""
    totals = df.groupBy("data_source").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_lookup(
        create_values_table(df.sparkSession, "data_source", sources),
        totals,
        ["data_source"],
    ).fillna(0)


def cleaning_funnel(classified: DataFrame, sources: Sequence[str] = FEEDS) -> DataFrame:
    """Count input rows, rows removed per stage and output rows. Removed and output rows sum to ``rows_in``."""
    return aggregate_per_feed(
        classified,
        sources,
        rows_in=F.sum("copies"),
        duplicates_removed=F.sum(F.col("copies") - 1),
        conflicts_removed=F.count_if(F.col("removed_as") == PAYMENT_CONFLICT),
        bad_quantity_removed=F.count_if(F.col("removed_as") == INVALID_QUANTITY),
        rows_out=F.count_if(F.isnull("removed_as")),
    )


def lookup_coverage(priced: DataFrame, sources: Sequence[str] = FEEDS) -> DataFrame:
    """Count sales that needed price imputation, still have a null price, or have no match in the product master."""
    return aggregate_per_feed(
        priced,
        sources,
        sale_count=F.count("*"),
        prices_needed=F.count_if("needed_price"),
        prices_still_null=F.count_if(F.isnull("price")),
        unmatched_rows=F.count_if(F.isnull("category_standard")),
    )


def price_imputation_counts(
    priced: DataFrame, sources: Sequence[str] = FEEDS
) -> DataFrame:
    """Count prices imputed from the product master and prices that are still missing."""
    return aggregate_per_feed(
        priced,
        sources,
        prices_filled=F.expr("count_if(needed_price AND price IS NOT NULL)"),
        prices_still_missing=F.count_if(F.isnull("price")),
    )


def date_provenance(parsed: DataFrame, sources: Sequence[str] = FEEDS) -> DataFrame:
    """Count dates by parse method (serial, string or failed) and report the range of parsed dates."""
    with_parse_method = parsed.withColumn(
        "date_kind", date_parse_method("transaction_date", "transaction_date_parsed")
    )
    return aggregate_per_feed(
        with_parse_method,
        sources,
        **{
            f"{method}_count": F.count_if(F.col("date_kind") == method)
            for method in ("serial", "string", "failed")
        },
        first_date=F.min("transaction_date_parsed"),
        last_date=F.max("transaction_date_parsed"),
    )


def shape(df: DataFrame) -> DataFrame:
    """Return the row count and column count as a single-row DataFrame."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def log_counts(title: str, counts: DataFrame) -> None:
    """Log a metrics table with one row per feed or per column. Row-level data must never be logged."""
    for row in counts.collect():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
