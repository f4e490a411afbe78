"""Fill missing values by median imputation, forward fill or a constant."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.operators.joins import join_lookup
from tillroll.operators.median import exact_medians


def impute_median(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls in each column with its exact median, computed globally or per ``group_by`` group."""
    if not columns:
        return df
    fill_exprs = {
        name: F.coalesce(quoted(name), quoted(f"median_{name}")) for name in columns
    }
    with_medians_df = join_lookup(df, exact_medians(df, columns, group_by), group_by)
    return with_medians_df.withColumns(fill_exprs).drop(
        *[f"median_{name}" for name in columns]
    )


def fill_unknown(
    df: DataFrame, columns: Sequence[str], fill_value: str = "Unknown"
) -> DataFrame:
    """Replace nulls in the given string columns with ``fill_value``. Empty strings are unchanged."""
    return df.withColumns(
        {name: F.coalesce(quoted(name), F.lit(fill_value)) for name in columns}
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each null with the last preceding non-null value in its group. Leading nulls are unchanged.

    ``order_column`` must be numeric, unique and non-null. A window over the whole table or a skewed group would
    run in one task, so rows are range-bucketed into blocks of roughly equal size. Each block of a group starts
    with a seed row holding the last values of the preceding blocks, and is then filled independently. The window
    that computes the seeds processes one row per block, regardless of table size.
    """
    if not columns:
        return df
    bucketed_df = _add_block_ids(df, order_column)
    position = F.col(quoted(order_column))

    def get_last_values(window):
        return {
            name: F.last(quoted(name), ignorenulls=True).over(window)
            for name in columns
        }

    block_last_values_df = bucketed_df.groupBy(*group_by, "_block").agg(
        *[
            F.max_by(quoted(name), F.when(F.isnotnull(quoted(name)), position)).alias(
                name
            )
            for name in columns
        ]
    )
    preceding_blocks_window = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = block_last_values_df.withColumns(
        get_last_values(preceding_blocks_window)
    )

    block_window = Window.partitionBy(*group_by, "_block").orderBy(
        position.asc_nulls_first()
    )
    seeded_df = bucketed_df.unionByName(seeds_df, allowMissingColumns=True)
    filled_df = seeded_df.withColumns(
        get_last_values(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    )
    return filled_df.filter(position.isNotNull()).drop("_block")


def _add_block_ids(df: DataFrame, order_column: str) -> DataFrame:
    """Add ``_block``, increasing with ``order_column``. Several blocks per shuffle partition reduce hash skew."""
    n_blocks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_position_df = df.withColumn(
        "_position", F.col(quoted(order_column)).cast("double")
    )
    quantiles = with_position_df.approxQuantile(
        "_position", [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return (
        Bucketizer(splits=splits, inputCol="_position", outputCol="_block")
        .transform(with_position_df)
        .drop("_position")
    )
