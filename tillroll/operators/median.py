"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.operators.joins import join_lookup


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    *extra_aggs: Column,
    accuracy: int = 100_000,
) -> DataFrame:
    """Return one row per group with ``median_<column>`` for each column, plus any ``extra_aggs``.

    Spark's ``median`` collects every distinct value of a group in one task. To avoid that, a first pass finds
    guaranteed lower and upper bounds on the median, using a quantile sketch with a rank error of at most
    1/accuracy. Clamping all values to those bounds preserves the median, and the second pass holds only the
    distinct values between them, at most 6/accuracy of the group.
    """
    percentiles = (
        f"array({max(0.5 - 2 / accuracy, 0.0)}D, {min(0.5 + 2 / accuracy, 1.0)}D)"
    )
    bounds_exprs, median_exprs = [], []
    for i, name in enumerate(columns):
        value = f"double({quoted(name)})"
        bounds = f"_bracket_{i}"
        bounds_exprs.append(
            F.expr(f"approx_percentile({value}, {percentiles}, {accuracy}) AS {bounds}")
        )
        clamped = f"IF({value} IS NULL, NULL, least(greatest({value}, {bounds}[0]), {bounds}[1]))"
        median_exprs.append(F.expr(f"median({clamped}) AS {quoted(f'median_{name}')}"))
    return (
        join_lookup(df, df.groupBy(*group_by).agg(*bounds_exprs), group_by)
        .groupBy(*group_by)
        .agg(*median_exprs, *extra_aggs)
    )
