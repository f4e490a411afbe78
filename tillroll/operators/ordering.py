"""Row numbering and ranking without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.operators.joins import join_lookup
from tillroll.session import checkpoint

# Approximate ratio of input rows to output rows for a task in a top-N reduction.
FAN_IN = 16


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str = "sort_order"
) -> DataFrame:
    """Sort the rows and add consecutive row numbers, starting at 1, as ``output_column``.

    The sort range-partitions the data. Each partition numbers its own rows, offset by the sizes of the preceding
    partitions, so only one row per partition is collected. Spark samples to choose the range boundaries; the
    checkpoint ensures that the partitions counted are the ones returned.
    """
    sorted_df = df.orderBy(*order_by)
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _part", "monotonically_increasing_id() _place"
        )
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in _compute_partition_offsets(indexed_df)
    )
    return indexed_df.selectExpr(
        "* EXCEPT (_part, _place)",
        f"_place + array({offsets_sql})[_part] AS {output_column}",
    )


def _compute_partition_offsets(indexed_df: DataFrame) -> list[int]:
    """Return the offset to add to ``_place`` in each partition. A single partition starts at 0, so needs no count."""
    offsets = [1] * max(indexed_df.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        next_row_number = 1
        for partition_id, min_id, row_count in sorted(
            indexed_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
        ):
            offsets[partition_id] = next_row_number - min_id
            next_row_number += row_count
    return offsets


def number_rows_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str = "sort_order",
) -> DataFrame:
    """Like ``number_rows``, but restart at 1 for each group. A large group can span many partitions."""
    numbered_df = number_rows(df, [*group_by, *order_by], output_column)
    group_starts_df = numbered_df.groupBy(*group_by).agg(
        F.min(output_column).alias("_start")
    )
    return (
        join_lookup(numbered_df, group_starts_df, group_by)
        .withColumn(output_column, F.col(output_column) - F.col("_start") + 1)
        .drop("_start")
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``sort_order``.

    Spark pushes the rank limit down to each task before the shuffle, so groups can be of any size.
    """
    rank = F.rank() if keep_ties else F.row_number()
    ranked_df = df.withColumn(
        "sort_order", rank.over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("sort_order") <= n).withColumn(
        "sort_order", F.col("sort_order").cast("bigint")
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, max_input_rows: int
) -> DataFrame:
    """Return the top ``n`` rows of a DataFrame that has at most ``max_input_rows`` rows.

    A plain limit sends the top rows of every partition to one task, which does not scale to thousands of rows
    from thousands of partitions. The input is therefore first reduced to the top ``n`` of bounded-size hash buckets.
    """
    while (n_buckets := max_input_rows // (FAN_IN * max(n, 1))) > 1:
        bucketed_df = df.withColumn(
            "_heat",
            F.pmod(F.xxhash64(F.lit(n_buckets), F.struct("*")), F.lit(n_buckets)),
        )
        df = top_n_per_group(bucketed_df, ["_heat"], order_by, n).drop(
            "_heat", "sort_order"
        )
        max_input_rows = n_buckets * n
    return df.orderBy(*order_by).limit(n)
