"""The many-to-one lookup join shared by all jobs."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import quoted

# Broadcast limits for a measured lookup: a multiple of the session's threshold and a fraction of the smallest heap.
BROADCAST_THRESHOLD_FACTOR = 32
MAX_HEAP_FRACTION = 1 / 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has at most one row per key, using null-safe equality.

    No join hint is applied: Spark broadcasts the lookup if it is below the session's threshold, and otherwise
    shuffles both sides and splits skewed partitions. AQE skew handling applies only to a join that sits directly
    on two shuffles and whose partitioning is not needed downstream. A plain equi-join next to a ``groupBy`` on
    the same keys shares that partitioning and leaves a hot key in one task; the null-safe join has its own
    partitioning.

    With no join keys, the lookup must be a single row of global aggregates, which is added to every row.
    """
    if not join_keys:
        return _attach_aggregates(df, lookup)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*key_aliases.values())
    )


def broadcast_if_fits(
    lookup: DataFrame, measured: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the lookup's measured size is below the limit; otherwise let Spark choose.

    Spark's threshold ignores the other side of the join, so a lookup just above it forces a shuffle and sort of
    all sales. Measuring scans the lookup, so pass a materialized one, or set ``measured`` to a materialized
    table that is at least as large.
    """
    measured = lookup if measured is None else measured
    variable_width_columns = [
        quoted(name) for name, dtype in measured.dtypes if dtype in ("string", "binary")
    ]
    size_exprs = [
        str(8 + 8 * len(measured.columns)),
        *[f"coalesce(octet_length({name}), 0)" for name in variable_width_columns],
    ]
    [(size_bytes,)] = measured.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return (
        F.broadcast(lookup)
        if size_bytes < _get_broadcast_limit(lookup.sparkSession)
        else lookup
    )


def _get_broadcast_limit(spark: SparkSession) -> float:
    """Return the broadcast size limit in bytes, which is negative if the session disables broadcasts."""
    roles = (
        ["driver"]
        if spark.conf.get("spark.master").partition("[")[0] == "local"
        else ["driver", "executor"]
    )
    heap_bytes = min(
        _parse_bytes(spark.conf.get(f"spark.{role}.memory", "1g"), "m")
        for role in roles
    )
    threshold = _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), "b"
    )
    return min(threshold * BROADCAST_THRESHOLD_FACTOR, heap_bytes * MAX_HEAP_FRACTION)


def _parse_bytes(size: str, default_unit: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([bkmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)


def _attach_aggregates(df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
    if len(aggregates_df.columns) == 1:
        return df.withColumn(aggregates_df.columns[0], aggregates_df.scalar())
    with_struct_df = df.withColumn(
        "_figures", aggregates_df.selectExpr("struct(*)").scalar()
    )
    return with_struct_df.selectExpr("* EXCEPT (_figures)", "_figures.*")
