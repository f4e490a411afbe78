"""Validate the many-to-one relationships from the fact table to each dimension, which dashboard tools require."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.operators.reshape import unpivot_values, union_tables
from tillroll.plans.star.storage import DIMENSION_KEYS, FACT


def find_key_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Find keys that are null, duplicated in the dimension or missing from it, checked in that order.

    Returns one row per relationship and key, with the fact and dimension row counts and the affected revenue.
    The fact table is scanned once with no join: both sides are unioned and counted by key, with map-side partial
    aggregation.
    """
    keys = {
        dimension.removeprefix("dim_"): F.col(key).cast("string")
        for dimension, key in DIMENSION_KEYS.items()
    }
    group_columns = ("relationship", "key_value")
    key_tables = [
        star[FACT].select(
            unpivot_values(keys, *group_columns),
            F.lit(True).alias("in_fact"),
            "revenue",
        )
    ] + [
        star[f"dim_{relationship}"]
        .select(F.lit(relationship), key, F.lit(False))
        .toDF(*group_columns, "in_fact")
        for relationship, key in keys.items()
    ]
    counts = {
        "dimension_rows": F.count_if(~F.col("in_fact")),
        "fact_rows": F.count_if("in_fact"),
    }
    violation_type = (
        F.when(F.isnull("key_value"), "null_key")
        .when(counts["dimension_rows"] > 1, "repeated_key")
        .when(counts["dimension_rows"] == 0, "missing_key")
    )
    aggregates = {"problem": violation_type, **counts, "revenue": total("revenue")}
    key_stats = (
        union_tables(key_tables)
        .groupBy(*group_columns)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return key_stats.filter("problem IS NOT NULL")
