"""Audits of the cleaning rules: removed rows, payment failures, cross-feed reconciliation and late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_AMOUNT, total
from tillroll.operators.joins import join_lookup
from tillroll.plans.sales import cleaning
from tillroll.plans.sales.cleaning import (
    EXACT_DUPLICATE,
    INVALID_QUANTITY,
    PAYMENT_CONFLICT,
    has_status,
    is_positive,
)
from tillroll.plans.sales.fact import transform_sales, standard_labels
from tillroll.schema import FAILED, FEEDS, SUCCESSFUL
from tillroll.session import checkpoint


def audit_removed_rows(feeds: DataFrame) -> DataFrame:
    """Return each raw row removed by cleaning, with the first applicable reason and the row that superseded it.

    Duplicates are joined to their first occurrence by fingerprint to avoid shuffling the business columns.
    """
    fingerprinted = checkpoint(
        feeds.select(
            "data_source",
            "row_id",
            "transaction_id",
            "payment_status",
            "quantity",
            cleaning.fingerprint(),
        )
    )
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.min("row_id").alias("first_copy"), F.count("*").alias("copies")
    )
    with_first_copy = join_lookup(
        fingerprinted, groups.filter("copies > 1"), ["fingerprint"]
    )
    flagged = cleaning.flag_settled_failures(
        with_first_copy,
        cleaning.find_recovered_payments(fingerprinted, F.col("row_id")),
    )

    is_duplicate = F.col("row_id") > F.col("first_copy")
    reason = (
        F.when(is_duplicate, EXACT_DUPLICATE)
        .when(F.isnotnull("settled_by"), PAYMENT_CONFLICT)
        .when(~is_positive("quantity"), INVALID_QUANTITY)
    )
    displaced_by = F.when(is_duplicate, F.col("first_copy")).otherwise(
        F.col("settled_by")
    )
    audit = flagged.withColumns(
        {"reason": reason, "displaced_by": displaced_by}
    ).filter("reason IS NOT NULL")
    return audit.select(
        "data_source", "row_id", "transaction_id", "reason", "displaced_by"
    )


def failure_rates(classified: DataFrame) -> DataFrame:
    """Compute distinct attempts, failures, recovered failures and the failure rate per payment method and channel."""
    labels = standard_labels()
    counts = classified.groupBy(
        labels["payment_method"].alias("payment_method"),
        labels["purchase_location"].alias("channel"),
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(has_status(FAILED)).alias("failed_attempts"),
        F.count_if(F.col("removed_as") == PAYMENT_CONFLICT).alias("recovered_failures"),
    )
    return counts.selectExpr(
        "*",
        "failed_attempts - recovered_failures AS lone_failures",
        "failed_attempts / attempts * 100 AS failure_pct",
    )


def reconcile_feeds(sales: DataFrame, sources: tuple[str, str] = FEEDS) -> DataFrame:
    """Compare payment status and revenue for transactions that have sales in both feeds.

    ``superseded_revenue`` is the revenue that would be dropped if a success in one feed also removed failures
    in the other.
    """
    status = F.col("payment_status")
    agg_exprs = [total("revenue", where=status == FAILED).alias("failed_revenue")]
    for feed_index, source in enumerate(sources, start=1):
        in_feed = F.col("data_source") == source
        agg_exprs += [
            F.count_if(in_feed).alias(f"sales_{feed_index}"),
            total("revenue", where=in_feed).alias(f"revenue_{feed_index}"),
            F.bool_or(in_feed & (status == SUCCESSFUL)).alias(
                f"succeeded_{feed_index}"
            ),
            F.bool_or(in_feed & (status == FAILED)).alias(f"failed_{feed_index}"),
        ]
    transactions = (
        sales.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(*agg_exprs)
    )
    has_conflict = "succeeded_1 AND failed_2 OR succeeded_2 AND failed_1"
    return transactions.filter("sales_1 > 0 AND sales_2 > 0").selectExpr(
        "transaction_id",
        "sales_1",
        "sales_2",
        "revenue_1",
        "revenue_2",
        f"""CASE WHEN {has_conflict} THEN 'status_conflict'
                 WHEN revenue_1 <> revenue_2 THEN 'amount_differs'
                 ELSE 'double_counted' END AS verdict""",
        f"CAST(IF({has_conflict}, failed_revenue, 0) AS {TOTAL_AMOUNT}) AS superseded_revenue",
    )


def restate_months(
    feeds: DataFrame, lookup: DataFrame, earlier_run: datetime
) -> DataFrame:
    """Return monthly revenue based on the exports before ``earlier_run``, along with the changes since then.

    The feeds are cleaned once for both points in time: each deduplicated row tracks its ``row_id`` as of the
    cutoff, and each failed payment tracks the export time of its first successful attempt.
    """
    cutoff = F.lit(earlier_run.isoformat()).cast("timestamp_ntz")
    earlier_row_id = F.min(
        F.when(F.col("exported_at") < cutoff, F.col("row_id"))
    ).alias("earlier_row_id")
    deduplicated = cleaning.keep_positive(
        cleaning.deduplicate_attempts(feeds, earlier_row_id)
    )
    flagged = cleaning.flag_settled_failures(
        deduplicated, cleaning.find_recovered_payments(feeds, F.col("exported_at"))
    )

    is_current = F.isnull("settled_by")
    was_sale = F.isnotnull("earlier_row_id") & (
        is_current | (F.col("settled_by") >= cutoff)
    )
    is_unchanged = is_current & F.expr("row_id <=> earlier_row_id")
    is_added = is_current & ~is_unchanged
    is_withdrawn = was_sale & ~is_unchanged
    return (
        transform_sales(flagged.filter(is_current | was_sale), lookup)
        .groupBy("transaction_year", "transaction_month")
        .agg(
            total("revenue", was_sale).alias("earlier_revenue"),
            F.count_if(is_added).alias("added_sales"),
            total("revenue", is_added).alias("added_revenue"),
            F.count_if(is_withdrawn).alias("withdrawn_sales"),
            total("revenue", is_withdrawn).alias("withdrawn_revenue"),
            total("revenue", is_current).alias("current_revenue"),
        )
    )
