"""Union and unpivot DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tag_source(df: DataFrame, source: str, column: str = "data_source") -> DataFrame:
    """Add a column with the name of the source table."""
    return df.withColumn(column, F.lit(source))


def union_sources(
    sources: Mapping[str, DataFrame], column: str = "data_source"
) -> DataFrame:
    """Union named DataFrames, tagging each row with its source name."""
    return union_tables(
        tag_source(df, source, column) for source, df in sources.items()
    )


def unpivot_values(
    values: Mapping[str, Column | Sequence[Column]], *output_columns: str
) -> Column:
    """Build a ``stack`` expression for ``select`` that emits one row per entry: its label, then its values."""
    stack_args = [
        expr
        for label, value in values.items()
        for expr in (F.lit(label), *([value] if isinstance(value, Column) else value))
    ]
    return F.stack(F.lit(len(values)), *stack_args).alias(*output_columns)


def create_values_table(
    spark: SparkSession, column: str, values: Iterable
) -> DataFrame:
    """Create a single-column DataFrame, for reports that must include certain rows even without matching data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def create_empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimiser knows it is empty and eliminates joins to it."""
    return (
        spark.range(1)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
        )
        .limit(0)
    )
