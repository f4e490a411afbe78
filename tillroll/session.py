"""Spark session setup, the shared checkpoint directory, and concurrent execution of independent actions."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import SetupError
from tillroll.sources.files import (
    get_qualified_path,
    remove,
    remove_at_exit,
    write_bytes,
)

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per transaction, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Most jobs start with the same stages, so compile their generated code once and reuse it from the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM won't JIT-compile larger methods, which a long vocabulary could generate; this makes Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_work_folder_lock = threading.Lock()
_shipping_lock = threading.Lock()
_shipped_to: WeakSet[SparkContext] = WeakSet()
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It must be configured on a cluster. Local mode defaults to a temporary directory, deleted when the session ends.
    """
    sc = spark.sparkContext
    with _work_folder_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise SetupError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
            remove_at_exit(spark, checkpoint_dir)
        if (
            active_dir is None
            or urlparse(checkpoint_dir).path.rstrip("/") not in active_dir
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no caller-specified location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is slower to write than ``checkpoint`` but allows column pruning.

    The table gets its own new directory, deleted on application exit. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(rows.sparkSession, "staged")
    rows.write.options(**(options or {})).parquet(staging_dir, mode="errorifexists")
    remove_at_exit(spark, staging_dir)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir)
    _staged_folders[staged_df] = staging_dir
    return staged_df


def unstage(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``stage``. It must not be read afterwards."""
    remove(staged_df.sparkSession, _staged_folders.pop(staged_df))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per context, so tasks can import it without installation."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive already submitted to the executors.
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = new_scratch_path(spark, "code")
        path = get_qualified_path(spark, f"{scratch_dir}/{package_dir.name}-tasks.zip")
        write_bytes(spark, path, buffer.getvalue())
        remove_at_exit(spark, scratch_dir)
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle.

    The tasks inherit the caller's job group and tags. The first failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
