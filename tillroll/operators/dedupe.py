"""Row deduplication.

These operators use aggregations rather than windows: partial aggregation runs before the shuffle, so even a row
duplicated a billion times is shuffled only once per task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import quoted


def drop_exact_duplicates(
    df: DataFrame, columns: Sequence[str], order_column: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_column`` of each group of duplicates.

    Nulls compare equal. ``extra_aggs`` are additional aggregates per group, such as a count. String columns come
    first in the result and are packed into one struct key, which Spark groups by twice as fast as separate keys.
    """
    dtypes = dict(df.dtypes)
    string_key = F.expr(
        f"{_struct(name for name in columns if dtypes[name] == 'string')} AS _texts"
    )
    grouped = df.groupBy(
        string_key, *[quoted(name) for name in columns if dtypes[name] != "string"]
    )
    deduplicated_df = grouped.agg(
        F.expr(f"min({quoted(order_column)}) AS {quoted(order_column)}"), *extra_aggs
    )
    return deduplicated_df.selectExpr("_texts.*", "* EXCEPT (_texts)")


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _pick_per_key(df, keys, "min_by", order_by)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first."""
    return _pick_per_key(df, keys, "max_by", order_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], agg_function: str, order_by: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    agg_expr = F.expr(
        f"{agg_function}({_struct(value_columns)}, {_struct(order_by)}) AS _picked"
    )
    select_exprs = [
        quoted(name) if name in keys else f"_picked.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*map(quoted, keys)).agg(agg_expr).selectExpr(*select_exprs)


def _struct(columns: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"
