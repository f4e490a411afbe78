"""Detection of raw rows that duplicate rows from earlier batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import split_codegen
from tillroll.operators.joins import broadcast_if_fits
from tillroll.operators.reshape import union_tables
from tillroll.plans.sales.cleaning import fingerprint, keep_positive, with_fingerprint
from tillroll.plans.sales.fact import sale_date
from tillroll.session import checkpoint
from tillroll.sources.stored import PartitionedTable


class FingerprintIndex:
    """The fingerprints of ingested rows, partitioned by sale month.

    Duplicates share a sale date however late they arrive, so a batch reads only the partitions for its own months.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {"fingerprint": "binary", "row_id": "bigint", "sale_month": "int"}
        self.table = PartitionedTable(spark, path, schema, "sale_month")

    def take_in(self, feeds: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch's raw rows with a valid quantity, hashing each once, and return their ``copies_of`` result."""
        duplicates = self.copies_of(
            self.add(batch_id, _fingerprint_rows(keep_positive(feeds))), batch_id
        )
        return broadcast_if_fits(checkpoint(duplicates)) if batch_id else duplicates

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Index a batch's rows, which must have a ``fingerprint`` and a parsed date, and return the index entries."""
        return self.table.write(batch_id, _to_index_entries(df))

    def copies_of(self, feeds: DataFrame, before: int) -> DataFrame:
        """Return one row per ``fingerprint`` in these raw rows or index entries that was seen prior to batch ``before``.

        ``row_id`` is its lowest row id in the earlier batches, and ``new_row_id`` is its lowest among the given rows.
        """
        entries = (
            feeds
            if "sale_month" in feeds.columns
            else _to_index_entries(_fingerprint_rows(feeds))
        )
        months = (
            {month for (month,) in entries.select("sale_month").distinct().collect()}
            if before
            else set()
        )
        shared_months = sorted(months & self.table.partitions(before))
        incoming = entries.filter(
            F.col("sale_month").isin(shared_months)
        ).withColumnRenamed("row_id", "new_row_id")
        combined = union_tables(
            [
                self.table.read_partitions(shared_months, before),
                incoming.withColumn("is_new", F.lit(True)),
            ]
        )
        min_row_ids = [F.min(name).alias(name) for name in ("row_id", "new_row_id")]
        in_both = F.expr("count(is_new) NOT IN (0, count(*)) AS in_both")
        return (
            combined.groupBy("fingerprint")
            .agg(*min_row_ids, in_both)
            .filter("in_both")
            .drop("in_both")
        )


def flag_duplicates(distinct_rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``is_copy`` and ``earlier_row_id`` to a batch's distinct raw rows, using its ``copies_of`` result.

    The join key is the row id, which can collide across feeds, so the fingerprint disambiguates. It is compared
    as a prefix because an equality would make it a join key too, which Spark computes for every row.
    """
    duplicate_lookup = duplicates.selectExpr(
        "fingerprint AS _fingerprint", "new_row_id", "row_id AS earlier_row_id"
    )
    join_condition = F.expr("row_id <=> new_row_id") & F.startswith(
        fingerprint(), F.col("_fingerprint")
    )
    flagged = distinct_rows.join(duplicate_lookup, join_condition, "left").withColumn(
        "is_copy", F.isnotnull("_fingerprint")
    )
    return flagged.drop("_fingerprint", "new_row_id")


def _fingerprint_rows(feeds: DataFrame) -> DataFrame:
    parsed_date = split_codegen(sale_date()).alias("transaction_date_parsed")
    return with_fingerprint(feeds).select("row_id", parsed_date, "fingerprint")


def _to_index_entries(df: DataFrame) -> DataFrame:
    return df.select(
        "row_id",
        _month_key("transaction_date_parsed").alias("sale_month"),
        "fingerprint",
    )


def _month_key(date_column: str) -> Column:
    """Return a yyyyMM key such as 202503, or 0 for a null date. Four-digit years limit this to 120,000 values."""
    return F.coalesce(F.year(date_column) * 100 + F.month(date_column), F.lit(0))
