"""Data profiling: table shapes, null counts, previews, distinct values and repair counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.functions.numbers import divide_to_hundredths
from tillroll.operators.median import exact_medians
from tillroll.operators.ordering import number_rows_within, top_n_per_group
from tillroll.operators.reshape import unpivot_values, union_sources
from tillroll.plans.sales.fact import standard_labels
from tillroll.plans.sales.sheets import (
    CleaningStrategy,
    normalize_sheet,
    get_columns_by_strategy,
)
from tillroll.schema import EXPORT_COLUMNS

# Columns allowed in previews. None of them contain customer PII.
PREVIEW_COLUMNS = ("row_id", "product_id", "product_name", "category", "price")


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's data type and null count (including NaN), plus the table's shape, in a single pass."""
    dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in EXPORT_COLUMNS]
    agg_exprs = ["count(*) AS row_count"]
    column_stats = {}
    for index, (name, dtype) in enumerate(dtypes):
        value = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("double", "float")
            else quoted(name)
        )
        agg_exprs.append(f"count(*) - count({value}) AS nulls_{index}")
        column_stats[name] = (F.lit(dtype), F.expr(f"nulls_{index}"))
    stats = df.selectExpr(*agg_exprs).select(
        "row_count", unpivot_values(column_stats, "column_name", "data_type", "nulls")
    )
    return stats.selectExpr(
        "column_name",
        "data_type",
        "row_count",
        f"{len(dtypes)} column_count",
        "nulls null_count",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table and union the results, with ``table_name`` as the first column."""
    return _union_by_table_name(
        {name: profile_table(df) for name, df in tables.items()}
    )


def null_analysis(sales: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column of the fact table."""
    null_pct = divide_to_hundredths(F.col("null_count") * 100, "row_count").alias(
        "null_percentage"
    )
    return profile_table(sales).select("column_name", "null_count", null_pct)


def get_first_rows(df: DataFrame, num_rows: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``num_rows`` rows in ``order_by`` order. Each task emits only its local top N."""
    return df.orderBy(*order_by).limit(num_rows)


def preview_tables(tables: Mapping[str, DataFrame], num_rows: int) -> DataFrame:
    """Union the first ``num_rows`` rows of each table, numbered by feed and ``row_id``, excluding PII columns."""
    preview = top_n_per_group(
        _union_by_table_name(tables),
        ["table_name"],
        ["data_source", "row_id"],
        num_rows,
    )
    return preview.select("table_name", "sort_order", *PREVIEW_COLUMNS)


def value_domains(cleaned: DataFrame) -> DataFrame:
    """Return each feed's sorted distinct values for the raw category and all five standardised labels."""
    fields = {"category_raw": F.col("category"), **standard_labels()}
    labelled = cleaned.withColumns(fields)
    values = labelled.select(
        "data_source",
        unpivot_values({name: F.col(name) for name in fields}, "field", "value"),
    )
    return number_rows_within(
        values.filter("value IS NOT NULL").distinct(),
        ["data_source", "field"],
        ["value"],
    )


def repair_counts(sheet: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Count the duplicate rows and the per-column missing and negative values that sheet cleaning would fix."""
    columns = [name for name in sheet.columns if name != order_col]
    numeric_cols = get_columns_by_strategy(
        sheet, CleaningStrategy.NUMBER, skip=[order_col]
    )
    agg_exprs = [F.expr("coalesce(sum(_copies - 1), 0) AS duplicates_dropped")]
    column_stats = {}
    for index, name in enumerate(columns):
        agg_exprs.append(F.expr(f"count_if({quoted(name)} IS NULL) AS missing_{index}"))
        negative_count = "0L"
        if name in numeric_cols:
            agg_exprs.append(
                F.expr(f"count_if({quoted(name)} < 0) AS negative_{index}")
            )
            negative_count = f"negative_{index} + IF({quoted(f'median_{name}')} < 0, missing_{index}, 0)"
        column_stats[name] = (
            F.expr("duplicates_dropped"),
            F.expr(f"missing_{index}"),
            F.expr(negative_count),
        )

    normalized = normalize_sheet(sheet, F.count("*").alias("_copies"), order=order_col)
    counts = (
        exact_medians(normalized, numeric_cols, (), *agg_exprs)
        if numeric_cols
        else normalized.agg(*agg_exprs)
    )
    return counts.select(
        unpivot_values(
            column_stats,
            "column_name",
            "duplicates_dropped",
            "missing_values",
            "negatives_corrected",
        )
    )


def sheet_repair_counts(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the repair counts of each sheet, with ``table_name`` as the first column."""
    return _union_by_table_name(
        {name: repair_counts(sheet) for name, sheet in sheets.items()}
    )


def _union_by_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_sources(tables, "table_name").selectExpr(
        "table_name", "* EXCEPT (table_name)"
    )
