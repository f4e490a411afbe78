"""Streaming readers for the input tables, using Spark's file source."""

from collections.abc import Collection, Mapping
from functools import partial
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import (
    BUSINESS_COLUMNS,
    DROP_COLUMNS,
    EXPORT_COLUMNS,
    FEEDS,
    WORKBOOK_DROPS,
    to_ddl,
)
from tillroll.session import run_concurrently
from tillroll.sources.files import count_files, is_write_complete, is_folder
from tillroll.sources.publish import replace_table
from tillroll.sources.tables import check_schema, read_table, union_feeds, table_path


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Mapping[str, str],
    job_folder: str,
    batches: int,
) -> DataFrame:
    """Stream the given columns of a table, splitting its existing data into about ``batches`` micro-batches.

    A directory is streamed in place. The file source reads each file whole and only once, so a single-file table
    is staged under ``audit`` in ``job_folder``. Each start copies only the rows that are not yet staged.
    """
    source_df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    check_schema(source_df, columns, name)
    reader = spark.readStream.schema(to_ddl(columns))
    if not is_folder(spark, path):
        path = f"{job_folder}/audit/{name}"
        reader = reader.option("recursiveFileLookup", True)
        _copy_new_rows(source_df.select(*columns), path, batches)
    return reader.option(
        "maxFilesPerTrigger", max(count_files(spark, path) // batches, 1)
    ).parquet(path)


def read_feed_stream(
    spark: SparkSession,
    data_dir: str,
    job_folder: str,
    batches: int,
    required_columns: Collection[str] = BUSINESS_COLUMNS,
) -> DataFrame:
    """Stream the union of both sales feeds, as in batch jobs. Business columns not in ``required_columns`` are null."""
    columns = EXPORT_COLUMNS | {
        name: BUSINESS_COLUMNS[name] for name in required_columns
    }
    readers = {
        name: partial(table_stream, spark, data_dir, name, columns, job_folder, batches)
        for name in FEEDS
    }
    return union_feeds(run_concurrently(spark, readers), tuple(EXPORT_COLUMNS))


def read_drop_stream(
    spark: SparkSession, data_dir: str, job_folder: str, batches: int
) -> DataFrame:
    """Read the workbook drops table as a stream."""
    return table_stream(
        spark, data_dir, WORKBOOK_DROPS, DROP_COLUMNS, job_folder, batches
    )


def _copy_new_rows(df: DataFrame, path: str, batches: int) -> None:
    """Write rows not yet staged to a new subdirectory, split into enough files for ``batches`` micro-batches."""
    copy_index = next(
        i for i in count() if not is_write_complete(df.sparkSession, f"{path}/copy-{i}")
    )
    num_files = batches * max(df.rdd.getNumPartitions(), 1)
    if copy_index:
        staged_df = df.sparkSession.read.parquet(
            *[f"{path}/copy-{i}" for i in range(copy_index)]
        )
        df = df.exceptAll(staged_df)
    if (row_count := df.count()) or not copy_index:
        replace_table(
            df,
            f"{path}/copy-{copy_index}",
            maxRecordsPerFile=ceil(row_count / num_files),
        )
