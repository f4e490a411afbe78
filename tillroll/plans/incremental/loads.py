"""Tracking of completed loads and deliveries, and batching of new deliveries into loads."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.reshape import create_empty_table
from tillroll.session import run_concurrently, stage
from tillroll.sources.files import list_names, touch
from tillroll.sources.stored import AppendTable

log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, int], object]

_DELIVERY_COLUMNS = {
    "sender": "string",
    "arrived_at": "timestamp_ntz",
    "row_count": "bigint",
    "checksum": "bigint",
}


class LoadLog:
    """A commit log: an empty marker file per completed load, named by batch id and load name, and a deliveries table.

    The marker is written last. An interrupted load has none, so the next load reuses its batch id and overwrites
    its partial output. Only one job may load into a store at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.markers = f"{path}/done"
        self.deliveries = AppendTable(spark, f"{path}/deliveries", _DELIVERY_COLUMNS)

    def done(self) -> list[str]:
        """Return the names of the completed loads, oldest first."""
        return [
            unquote(marker.partition("-")[2])
            for marker in sorted(list_names(self.spark, self.markers))
        ]

    def apply(self, name: str, df: DataFrame, merge_fn: MergeFunction) -> bool:
        """Call ``merge_fn`` with ``df`` and the next batch id unless the named load is done. Return True if it ran."""
        if name in self.done():
            log.info("Load '%s' is already done", name)
            return False
        self._take_in(
            name, df, create_empty_table(self.spark, _DELIVERY_COLUMNS), merge_fn
        )
        return True

    def catch_up(
        self,
        df: DataFrame,
        columns: Sequence[str],
        merge_fn: MergeFunction,
        num_loads: int = 1,
    ) -> None:
        """Apply all unprocessed deliveries, oldest first, in loads covering equal time intervals.

        ``columns`` names the sender, arrival time and row id columns. A delivery is all rows with the same sender and
        arrival time, and it can be arbitrarily late. A delivery whose ids have changed is reapplied, so ``merge_fn``
        must be idempotent. For rows that are already loaded, only those three columns are read.
        """
        sender_column, arrival_column, id_column = columns
        deliveries = df.groupBy(
            F.col(sender_column).alias("sender"),
            F.col(arrival_column).alias("arrived_at"),
        ).agg(
            F.count("*").alias("row_count"),
            F.bit_xor(F.xxhash64(id_column)).alias("checksum"),
        )
        loaded = self.deliveries.read(len(self.done()))
        pending = stage(
            join_lookup(deliveries, loaded, list(_DELIVERY_COLUMNS), "left_anti")
        )
        earliest, latest = pending.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        if earliest is None:
            return
        after_start = F.col("arrived_at") >= _timestamp_literal(earliest)
        tagged = df.withColumns(
            {"sender": F.col(sender_column), "arrived_at": F.col(arrival_column)}
        )
        for end in sorted(
            {
                earliest + (latest - earliest) * step // num_loads
                for step in range(1, num_loads + 1)
            }
        ):
            # The range filter is pushed down to the scan; the semi join excludes already loaded deliveries within it.
            in_interval = after_start & (F.col("arrived_at") <= _timestamp_literal(end))
            batch_deliveries = pending.filter(in_interval)
            batch_rows = join_lookup(
                tagged.filter(in_interval),
                batch_deliveries,
                ["sender", "arrived_at"],
                "left_semi",
            )
            self._take_in(
                f"until {end.isoformat()}",
                batch_rows.drop("sender", "arrived_at"),
                batch_deliveries,
                merge_fn,
            )
            after_start = F.col("arrived_at") > _timestamp_literal(end)

    def _take_in(
        self, name: str, df: DataFrame, deliveries: DataFrame, merge_fn: MergeFunction
    ) -> None:
        batch_id = len(self.done())
        tasks = {
            "merge": lambda: merge_fn(df, batch_id),
            "record": lambda: self.deliveries.write(batch_id, deliveries),
        }
        run_concurrently(self.spark, tasks)
        touch(self.spark, f"{self.markers}/{batch_id:08d}-{quote(name, safe='')}")
        log.info("Load '%s' is done", name)


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
