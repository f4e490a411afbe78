"""Write result tables as Parquet datasets, one directory per table."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.functions.money import total
from tillroll.operators.reshape import (
    create_empty_table,
    create_values_table,
    union_tables,
)
from tillroll.schema import CONTACT_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources.files import is_write_complete

log = logging.getLogger(__name__)

# Override cluster defaults: always overwrite the whole table and write the _SUCCESS marker that readers check for.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Snappy, the default, barely compresses IDs and hex digests; the fastest Zstandard level roughly halves their size.
ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def assert_no_contact_columns(table: DataFrame) -> None:
    """Raise if a table that is about to be published still has a raw email or phone column."""
    if pii_columns := [
        name for name in table.columns if name.lower() in CONTACT_COLUMNS
    ]:
        raise ValueError(
            f"Mask the contact details before publishing: {', '.join(pii_columns)}"
        )


def replace_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write a table, overwriting any previous or partial output. Extra ``options`` are passed to the writer."""
    writer = table.write.options(**_WRITE_OPTIONS, **ZSTD_PARQUET_OPTIONS).options(
        **options
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table with ``replace_table`` and return a DataFrame that reads it back."""
    replace_table(table, path, partition_by)
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return (
        written_df.select(*map(quoted, table.columns)) if partition_by else written_df
    )


def publish_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write an analyst-facing table with ``write_table``, after checking that it has no raw contact columns."""
    assert_no_contact_columns(table)
    written_df = write_table(table, path, partition_by)
    log.info("Published %s", path)
    return written_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``<output_dir>/<name>``. Intended for raw snapshots, which retain contact details."""
    return _write_concurrently(write_table, tables, output_dir)


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish each table to ``<output_dir>/<name>``."""
    return _write_concurrently(publish_table, tables, output_dir)


def empty_if_published(spark: SparkSession, path: str) -> None:
    """Truncate the table from a previous run, if there is one, preserving its schema."""
    if is_write_complete(spark, path):
        write_table(
            create_empty_table(spark, dict(spark.read.parquet(path).dtypes)), path
        )


def summarize_tables(
    tables: Mapping[str, DataFrame], amounts: Mapping[str, Column]
) -> DataFrame:
    """Return each table's ``name``, ``row_count`` and, if it has one, total ``amount``, computed in a single job."""
    names_df = create_values_table(
        next(iter(tables.values())).sparkSession, "name", tables
    )
    dfs = [
        table.select(F.lit(name), F.lit(1), amounts.get(name, F.lit(None))).toDF(
            "name", "entry", "amount"
        )
        for name, table in tables.items()
    ]
    amount = F.when(F.col("name").isin(list(amounts)), total("amount"))
    return (
        union_tables([*dfs, names_df])
        .groupBy("name")
        .agg(F.count("entry").alias("row_count"), amount.alias("amount"))
    )


def _write_concurrently(
    write, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(write, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        },
    )
