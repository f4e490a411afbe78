"""Expand date ranges into one row per day or month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_date_range(ranges_df: DataFrame, unit: str = "DAY") -> DataFrame:
    """Replace ``first_date`` and ``last_date`` with one row per ``date`` in the inclusive range.

    A mistyped year can produce a range of thousands of years, so ranges are first split by year and repartitioned.
    No array then holds more than 366 dates. With unit 'MONTH', ranges must start on the first of a month.
    """
    other_columns = ranges_df.drop("first_date", "last_date").columns
    years_df = ranges_df.withColumn(
        "_year", F.explode(F.sequence(F.year("first_date"), F.year("last_date")))
    )
    repartitioned_df = years_df.repartition(
        ranges_df.sparkSession.sparkContext.defaultParallelism, *other_columns, "_year"
    )
    start_expr = "greatest(first_date, make_date(_year, 1, 1))"
    end_expr = "least(last_date, make_date(_year, 12, 31))"
    return repartitioned_df.selectExpr(
        *other_columns,
        f"explode(sequence({start_expr}, {end_expr}, INTERVAL 1 {unit})) AS date",
    )


def get_date_range(df: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum ``date`` as ``first_date`` and ``last_date``."""
    return df.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
