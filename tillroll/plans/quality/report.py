"""The data quality report: four tables that compare the raw feeds with the final fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_numeric_text
from tillroll.operators.reshape import (
    unpivot_values,
    create_values_table,
    union_tables,
    union_sources,
)
from tillroll.plans.quality.profile import null_analysis
from tillroll.plans.sales.cleaning import (
    is_positive,
    classify_rows_low_shuffle,
    extract_valid_sales,
)
from tillroll.plans.sales.fact import (
    transform_sales,
    lacks_price,
    sale_date,
    standard_labels,
)
from tillroll.plans.sales.products import build_product_lookup
from tillroll.schema import FAILED, FEEDS, FLAT_FACT_COLUMNS
from tillroll.session import stage
from tillroll.sources.publish import ZSTD_PARQUET_OPTIONS

# Maps each distinct-count metric to the column it counts.
UNIQUE_METRICS = {
    "Unique Transaction IDs": "transaction_id",
    "Unique Customers": "customer_id",
    "Unique Products": "product_id",
}


def prepare_for_audit(
    feeds: DataFrame,
    products: DataFrame,
    price_scope: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the classified rows and the flat fact as views of one staged table, so the feeds are cleaned only once.

    The classified rows retain the raw values needed by the audit. Contact details are masked before staging.
    ``price_scope`` holds named expressions used as additional join keys for the product price lookup.
    """
    changed_cols = ("payment_status", "price", "category")
    scope = dict(price_scope or {})
    classified = classify_rows_low_shuffle(feeds).selectExpr(
        "*", *[f"{name} AS raw_{name}" for name in changed_cols]
    )
    lookup = build_product_lookup(products.withColumns(scope), list(scope))
    staged = stage(
        transform_sales(classified.withColumns(scope), lookup, list(scope)),
        ZSTD_PARQUET_OPTIONS,
    )
    unchanged_cols = (
        "data_source",
        "copies",
        "removed_as",
        "quantity",
        "transaction_date",
        *UNIQUE_METRICS.values(),
    )
    raw_view = staged.selectExpr(
        *unchanged_cols, *[f"raw_{name} AS {name}" for name in changed_cols]
    )
    return raw_view, extract_valid_sales(staged).selectExpr(*FLAT_FACT_COLUMNS)


def raw_vs_clean(classified: DataFrame, sources: Sequence[str] = FEEDS) -> DataFrame:
    """Compute nine metrics for each raw feed and the final fact table in a single pass over the classified rows.

    The "Removed" and "Imputed" metrics count defects across all raw rows, so they overlap, and are null for the
    final fact table. See ``cleaning_funnel`` for the rows that each stage actually removes.
    """
    copies = F.col("copies")
    one = F.lit(1).cast("bigint")
    null = F.lit(None).cast("bigint")

    # Metric name -> (value to count distinct or None, row weight in the raw feed, row weight in the fact table).
    metrics = {
        "Total Rows": (None, copies, one),
        "Exact Duplicate Rows Removed": (None, copies - 1, null),
        "Failed Payment Rows Removed": (
            None,
            F.when(F.lower("payment_status") == FAILED, copies),
            null,
        ),
        "Invalid Quantity Rows Removed": (
            None,
            F.when(~is_positive("quantity"), copies),
            null,
        ),
        "Missing Prices Imputed": (None, F.when(lacks_price(), copies), null),
        "Rows with Null Dates": (
            None,
            F.when(F.isnull("transaction_date"), copies),
            F.col("is_undated"),
        ),
    }
    for metric, name in UNIQUE_METRICS.items():
        is_not_null = F.isnotnull(name).cast("bigint")
        metrics[metric] = (F.col(name), is_not_null, is_not_null)
    weights = {
        metric: (F.lit(value), raw, final)
        for metric, (value, raw, final) in metrics.items()
    }

    columns = {
        f"{source}_raw": F.when(F.col("data_source") == source, F.col("raw"))
        for source in sources
    }
    columns["final_combined"] = F.when(F.isnull("removed_as"), F.col("final"))
    value_counts = (
        classified.withColumn("is_undated", sale_date().isNull().cast("bigint"))
        .select(
            "data_source",
            "removed_as",
            unpivot_values(weights, "metric", "value", "raw", "final"),
        )
        .filter("raw > 0 OR final > 0")
        .groupBy("metric", "value")
        .agg(*[F.sum(weight).alias(name) for name, weight in columns.items()])
    )
    all_metrics = union_tables(
        [value_counts, create_values_table(classified.sparkSession, "metric", metrics)]
    )
    totals = all_metrics.groupBy("metric").agg(
        *[
            F.expr(
                f"coalesce(sum(IF(value IS NULL, `{name}`, int(`{name}` > 0))), 0) AS `{name}`"
            )
            for name in columns
        ]
    )
    applies_to_fact = F.col("metric").isin(
        [metric for metric, (_, _, final) in metrics.items() if final is not null]
    )
    return totals.withColumn(
        "final_combined", F.when(applies_to_fact, F.col("final_combined"))
    )


def category_mapping_audit(feeds: DataFrame) -> DataFrame:
    """List each distinct raw category value with its standardised label."""
    raw_categories = feeds.select("category").filter("category IS NOT NULL").distinct()
    label = standard_labels()["category"]
    return raw_categories.select(
        F.col("category").alias("raw_category"), label.alias("standardized_category")
    )


def date_parse_summary(
    feeds: DataFrame, dated_sales: DataFrame, copies: str | None = None
) -> DataFrame:
    """Count numeric and non-numeric raw dates and sales without a parsed date, and report the parsed date range.

    Raw dates are counted by format regardless of validity; ``date_provenance`` counts those actually parsed.
    ``copies`` optionally names a column with the number of raw rows that each row of ``feeds`` represents.
    """
    is_numeric = is_numeric_text("transaction_date")
    weight = F.lit(1) if copies is None else F.col(copies)
    formats = {"numbers": is_numeric, "texts": ~is_numeric}
    raw_stats = feeds.agg(
        *[
            F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).alias(name)
            for name, condition in formats.items()
        ]
    )
    final_stats = dated_sales.selectExpr(
        "count(*) - count(transaction_date_parsed) AS failed",
        "coalesce(string(min(transaction_date_parsed)), 'N/A') AS first_date",
        "coalesce(string(max(transaction_date_parsed)), 'N/A') AS last_date",
    )
    raw_metrics = {
        "Dates parsed from Excel serial format": F.expr("string(numbers)"),
        "Dates parsed from MM-DD-YYYY string format": F.expr("string(texts)"),
    }
    final_metrics = {
        "Failed date parses (NaT)": F.expr("string(failed)"),
        "Date range (min to max)": F.expr("first_date || ' to ' || last_date"),
    }
    return raw_stats.select(unpivot_values(raw_metrics, "metric", "value")).union(
        final_stats.select(unpivot_values(final_metrics, "metric", "value"))
    )


def build_quality_tables(
    classified: DataFrame, sales: DataFrame, sources: Sequence[str] = FEEDS
) -> dict[str, DataFrame]:
    """Build the four report tables from the output of ``prepare_for_audit``. Each is keyed by its first column."""
    return {
        "raw_vs_clean": raw_vs_clean(classified, sources),
        "category_standardization": category_mapping_audit(classified),
        "date_parse_summary": date_parse_summary(classified, sales, "copies"),
        "null_analysis": null_analysis(sales),
    }


def unpivot_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the report to one row per cell, with its table name, row key, column name and string value."""
    unpivoted = {}
    for name, df in tables.items():
        key, *columns = df.columns
        cells = unpivot_values(
            {column: F.col(column).cast("string") for column in columns},
            "cell_column",
            "cell_value",
        )
        unpivoted[name] = df.select(F.col(key).alias("row_label"), cells)
    return union_sources(unpivoted, "table_name").select(
        "table_name", "row_label", "cell_column", "cell_value"
    )
