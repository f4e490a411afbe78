"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import slice_by_budget, run_offsets
from tillroll.session import ship_package, stage

# Sized so that a chunk of text and its derived arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as columns in schema order."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(_as_arrow, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply a function to chunks of rows, never splitting a text across chunks."""
    return map_partitions(df, lambda batches: map(func, text_chunks(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to batches of complete groups and their offsets. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes many small groups in a single call.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_group = None
        for batch in batches:
            combined = (
                batch if last_group is None else pa.concat_batches([last_group, batch])
            )
            starts = get_group_offsets(combined)[:-1]
            last_group = combined.slice(starts[-1])
            if starts[-1]:
                yield from func(combined.slice(0, starts[-1]), starts)
        if last_group is not None:
            yield from func(last_group, get_group_offsets(last_group))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of ``text``. An oversized text gets its own chunk."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, max_bytes
        ):
            yield batch[row_slice]


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage the DataFrame in the shared directory and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set the Arrow batch byte limit unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    ship_package(spark)


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the garbage collection a worker runs after every task skips loaded libraries."""
    gc.freeze()


def _as_arrow(column: np.ndarray | pa.Array | list, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
