"""Parquet tables maintained by incremental loads and streams, with one directory per batch ID.

A batch reads only earlier batches and overwrites only its own directory. Retrying an interrupted batch is
therefore idempotent, and readers never see a partially written directory.

Every eighth batch first compacts the previous eight into one directory, every 64th the previous 64, and so on. For n
batches, readers thus open at most 8 log8 n directories, and each row is rewritten log8 n times. Directories
superseded by compaction are left for the file system's retention policy to expire.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedupe import keep_last_per_key
from tillroll.operators.reshape import create_empty_table, union_tables
from tillroll.schema import to_ddl
from tillroll.sources.files import is_write_complete, list_names
from tillroll.sources.publish import replace_table

COMPACTION_INTERVAL = 8


class _Folder(NamedTuple):
    """A directory containing the rows of batches ``first`` through ``last``, inclusive."""

    name: str
    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        prefix, *batch_ids = name.split("-")
        return cls(
            name, 0 if prefix == "snapshot" else int(batch_ids[0]), int(batch_ids[-1])
        )


class AppendTable:
    """An append-only table that reads as the union of all its batches."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the written rows."""
        self._merge_before(batch_id)
        return self._write(f"batch-{batch_id}", batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._rows(self._folders(before))

    def next_batch(self) -> int:
        """Return the ID following that of the last committed batch."""
        return max((folder.last for folder in self._folders()), default=-1) + 1

    def compact(self, before: int | None = None, df: DataFrame | None = None) -> None:
        """Write the table, or ``df`` in its place, as one snapshot. No batch it covers may still need a retry."""
        folders = self._folders(before)
        if folders and not folders[0].name.startswith("snapshot"):
            self._write(
                f"snapshot-{folders[0].last}",
                folders[0].last,
                self._rows(folders) if df is None else df,
            )

    def _merge_before(self, batch_id: int) -> None:
        span = 1
        while batch_id and batch_id % (span * COMPACTION_INTERVAL) == 0:
            span *= COMPACTION_INTERVAL
        folders = (
            [
                folder
                for folder in self._folders(batch_id)
                if folder.last >= batch_id - span
            ]
            if span > 1
            else []
        )
        if len(folders) > 1:
            self._write(
                f"merged-{folders[-1].first}-{folders[0].last}",
                folders[0].last,
                self._rows(folders),
            )

    def _folders(self, before: int | None = None) -> list[_Folder]:
        """Return the minimal set of committed directories that covers all batches, newest first."""
        candidates = map(_Folder.parse, list_names(self.spark, self.path))
        folders = []
        for folder in sorted(
            candidates,
            key=lambda folder: (folder.last, -folder.first, folder.name),
            reverse=True,
        ):
            if (before is None or folder.last < before) and is_write_complete(
                self.spark, f"{self.path}/{folder.name}"
            ):
                folders.append(folder)
                before = folder.first
        return folders

    def _rows(self, folders: Sequence[_Folder]) -> DataFrame:
        return self._scan([folder.name for folder in folders]).drop("batch")

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        columns = {**self.columns, "batch": "bigint"}
        if not subdirs:
            return create_empty_table(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self.path}/{subdir}" for subdir in subdirs])

    def _write(self, subdir: str, batch_id: int, df: DataFrame) -> DataFrame:
        cast_exprs = [
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        ]
        self._store(
            df.selectExpr(*cast_exprs, f"{batch_id}L AS batch"), f"{self.path}/{subdir}"
        )
        return self._scan([subdir]).drop("batch")

    def _store(self, df: DataFrame, path: str) -> None:
        replace_table(df, path)


class PartitionedTable(AppendTable):
    """A table partitioned by an integer column, so that readers can prune partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: str,
    ):
        super().__init__(spark, path, columns)
        self.partition_by = partition_by

    def partitions(self, before: int | None = None) -> set[int]:
        """Return the values of the non-empty partitions, optionally prior to batch ``before``."""
        paths = [f"{self.path}/{folder.name}" for folder in self._folders(before)]
        return {
            int(partition.removeprefix("part="))
            for path in paths
            for partition in list_names(self.spark, path)
        }

    def read_partitions(
        self, values: Collection[int], before: int | None = None
    ) -> DataFrame:
        """Read the partitions with the given values, optionally prior to batch ``before``."""
        partition_names = {f"part={value}" for value in values}
        return self._scan(
            [
                f"{folder.name}/{partition}"
                for folder in self._folders(before)
                for partition in partition_names.intersection(
                    list_names(self.spark, f"{self.path}/{folder.name}")
                )
            ]
        ).drop("batch")

    def _store(self, df: DataFrame, path: str) -> None:
        replace_table(
            df.withColumn("part", F.col(self.partition_by)).hint("rebalance", "part"),
            path,
            ["part"],
        )


class UpsertTable(AppendTable):
    """A merge-on-read table whose batches upsert rows by key. Each batch writes only its changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Iterable[str],
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to the keys in ``only`` or to batches prior to ``before``."""
        return self._rows(self._folders(before), only)

    def _rows(
        self, folders: Sequence[_Folder], only: DataFrame | None = None
    ) -> DataFrame:
        versions_df = self._scan([folder.name for folder in folders])
        versions_df = (
            versions_df
            if only is None
            else versions_df.join(only, self.keys, "left_semi")
        )
        return (
            keep_last_per_key(versions_df, self.keys, ["batch"])
            if len(folders) > 1
            else versions_df
        ).drop("batch")


class TotalsTable(UpsertTable):
    """Running totals per key."""

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add deltas to each key's totals. ``deltas_df`` must have all table columns; negative values subtract."""
        df = union_tables(
            [deltas_df.selectExpr(*self.columns, "true AS is_new"), self.read(batch_id)]
        )
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        self.write(
            batch_id,
            df.groupBy(*self.keys)
            .agg(*sums, F.bool_or("is_new").alias("changed"))
            .filter("changed"),
        )
