"""A stored flat fact table that batches of raw exports can be merged into in any order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_fits, join_lookup
from tillroll.operators.reshape import create_empty_table, union_tables
from tillroll.operators.screen import filter_possible_matches
from tillroll.plans.incremental.fingerprints import FingerprintIndex, flag_duplicates
from tillroll.plans.sales import cleaning
from tillroll.plans.sales.cleaning import PAYMENT_KEY
from tillroll.plans.sales.fact import transform_sales
from tillroll.schema import FAILED, FLAT_FACT_COLUMNS, SUCCESSFUL
from tillroll.session import run_concurrently
from tillroll.sources.stored import AppendTable

SALE_KEY = ["data_source", "row_id"]

# Columns retained for a deleted sale: its key, plus those needed to subtract it from monthly totals.
TOMBSTONE_COLUMNS = (
    *SALE_KEY,
    "transaction_year",
    "transaction_month",
    "category_standard",
    "revenue",
)

# The minimum set of columns that a store needs.
REQUIRED_COLUMNS = (
    *TOMBSTONE_COLUMNS,
    "transaction_id",
    "payment_status",
    "transaction_date_parsed",
)


class ChangeSet(NamedTuple):
    """The sales that a batch inserted, and the existing ones that it deleted."""

    added: DataFrame
    withdrawn: DataFrame


class FactStore:
    """Stores the fact in append-only tables, so writes scale with batch size and a batch never reads existing sales.

    ``added`` holds the inserted sales and ``withdrawn`` holds tombstones. A batch reads three narrow tables instead:
    the ``fingerprints`` for its months, the stored ``failures``, and the ``paid`` transactions within the id range
    of its failed payments. Raw contact details are never stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        columns: Sequence[str] = tuple(FLAT_FACT_COLUMNS),
    ):
        def build_schema(names: Sequence[str]) -> dict[str, str]:
            return {name: FLAT_FACT_COLUMNS[name] for name in names}

        self.columns = list(columns)
        metadata_schema = {"replaces": "bigint"}
        self.added = AppendTable(
            spark,
            f"{store_dir}/added",
            build_schema([*columns, *REQUIRED_COLUMNS]) | metadata_schema,
        )
        self.withdrawn = AppendTable(
            spark, f"{store_dir}/withdrawn", build_schema(TOMBSTONE_COLUMNS)
        )
        self.fingerprints = FingerprintIndex(spark, f"{store_dir}/fingerprints")
        self.failures = AppendTable(
            spark,
            f"{store_dir}/failures",
            build_schema([*TOMBSTONE_COLUMNS, *PAYMENT_KEY]),
        )
        self.paid = AppendTable(spark, f"{store_dir}/paid", build_schema(PAYMENT_KEY))

    def read(self) -> DataFrame:
        """Return the fact table as of the last batch whose inserts and deletes were both written."""
        return self._current().select(*self.columns)

    def merge(self, exports: DataFrame, batch_id: int, lookup: DataFrame) -> ChangeSet:
        """Merge unioned raw exports, so that the fact table matches a full rebuild from all rows merged so far."""
        spark = exports.sparkSession
        successful_keys = (
            exports.filter(cleaning.has_status(SUCCESSFUL))
            .select(*PAYMENT_KEY)
            .distinct()
        )
        prepare_tasks = {
            "paid": lambda: self.paid.write(
                batch_id, successful_keys.sortWithinPartitions("transaction_id")
            ),
            "copies": lambda: self.fingerprints.take_in(exports, batch_id),
            "kept": lambda: self._keep_sales(exports, batch_id),
        }
        newly_paid, duplicates, valid_sales = run_concurrently(
            spark, prepare_tasks
        ).values()

        # A duplicate of a stored sale is inserted only if it has a lower row_id, in which case it replaces that sale.
        to_insert = flag_duplicates(valid_sales, duplicates).filter(
            "NOT is_copy OR row_id < earlier_row_id"
        )
        inserted = self.added.write(
            batch_id,
            transform_sales(
                to_insert.withColumnRenamed("earlier_row_id", "replaces"), lookup
            ),
        )

        failures = self.failures.read(batch_id)
        candidate_payments = filter_possible_matches(newly_paid, failures, PAYMENT_KEY)
        resolved_failures = self._standing(
            join_lookup(failures, candidate_payments, PAYMENT_KEY, "left_semi"),
            batch_id,
        )
        replaced = inserted.filter("replaces IS NOT NULL").withColumn(
            "row_id", F.col("replaces")
        )
        finalize_tasks = {
            "withdrawn": lambda: self.withdrawn.write(
                batch_id,
                resolved_failures.unionByName(
                    replaced.select(*resolved_failures.columns)
                ),
            ),
            "failures": lambda: self.failures.write(
                batch_id, inserted.filter(F.col("payment_status") == FAILED)
            ),
        }
        return ChangeSet(inserted, run_concurrently(spark, finalize_tasks)["withdrawn"])

    def compact(self) -> None:
        """Apply the tombstones to the stored sales, so reads are a plain scan again. Call after a completed load."""
        next_batch_id = self.withdrawn.next_batch()
        self.added.compact(next_batch_id, self._current())
        self.failures.compact(
            next_batch_id,
            self._standing(self.failures.read(next_batch_id), next_batch_id),
        )
        self.withdrawn.compact(
            next_batch_id,
            create_empty_table(self.withdrawn.spark, self.withdrawn.columns),
        )
        self.paid.compact(
            next_batch_id,
            self.paid.read(next_batch_id)
            .distinct()
            .sortWithinPartitions("transaction_id"),
        )

    def _keep_sales(self, exports: DataFrame, batch_id: int) -> DataFrame:
        """Filter a batch to valid sales, taking successful payments from earlier batches into account."""
        if not batch_id:
            return cleaning.filter_valid_sales(exports)
        failed_keys = exports.filter(cleaning.has_status(FAILED)).select(*PAYMENT_KEY)
        # Ids mostly increase over time, so a range filter lets the scan skip most history using min/max statistics.
        min_id, max_id = failed_keys.agg(
            F.min("transaction_id"), F.max("transaction_id")
        ).first()
        in_range = F.col("transaction_id").between(min_id, max_id) | F.isnull(
            "transaction_id"
        )
        previously_paid = (
            self.paid.read(batch_id)
            .filter(in_range)
            .withColumn("payment_status", F.lit(SUCCESSFUL))
        )
        attempts = union_tables(
            [exports.select(*previously_paid.columns), previously_paid]
        )
        return cleaning.filter_valid_sales(
            exports,
            attempts=filter_possible_matches(attempts, failed_keys, PAYMENT_KEY),
        )

    def _current(self) -> DataFrame:
        # A merge writes its deletes after its inserts, so a batch without them is incomplete.
        next_batch_id = self.withdrawn.next_batch()
        deleted_keys = broadcast_if_fits(
            self.withdrawn.read(next_batch_id).select(*SALE_KEY)
        )
        return self.added.read(next_batch_id).join(deleted_keys, SALE_KEY, "left_anti")

    def _standing(self, sales: DataFrame, before: int) -> DataFrame:
        return sales.join(self.withdrawn.read(before), SALE_KEY, "left_anti")
