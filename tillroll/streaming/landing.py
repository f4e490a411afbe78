"""Streaming ingestion of workbooks into landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.schema import BUSINESS_COLUMNS, PRODUCT_COLUMNS
from tillroll.session import checkpoint, run_concurrently
from tillroll.sources import workbooks
from tillroll.sources.stored import AppendTable
from tillroll.streaming.job import StreamJob

FILE_KEY = {"content_sha256": "string"}
DELIVERY_COLUMNS = {
    "drop_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    **FILE_KEY,
}

# Maps each per-file row count column to the sheet whose ingested rows it counts.
ROW_COUNT_SHEETS = dict(
    zip(("product_rows", "feed1_rows", "feed2_rows"), workbooks.SHEETS)
)


class WorkbookLandingJob(StreamJob):
    """Deduplicates workbooks by content hash, decodes each once and writes its raw rows to the landing tables.

    Drops that are null, unreadable or missing a sheet are recorded in ``quarantine`` and don't fail the stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def make_table(name: str, columns: dict[str, str]) -> AppendTable:
            return AppendTable(spark, f"{folder}/{name}", columns)

        row_key = {**FILE_KEY, "sheet_row": "bigint"}
        self.products = make_table("products", {**row_key, **PRODUCT_COLUMNS})
        self.transactions = make_table(
            "transactions", {**row_key, "data_source": "string", **BUSINESS_COLUMNS}
        )
        self.files = make_table(
            "files",
            {
                **FILE_KEY,
                **dict.fromkeys(ROW_COUNT_SHEETS, "bigint"),
                "reason": "string",
            },
        )
        self.deliveries = make_table("deliveries", DELIVERY_COLUMNS)
        self.quarantine = make_table(
            "quarantine", {**DELIVERY_COLUMNS, "reason": "string"}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = list(FILE_KEY)
        deliveries_df = self.deliveries.write(
            batch_id, batch_df.withColumn("content_sha256", F.sha2("content", 256))
        )
        first_drops_df = (
            deliveries_df.dropna(subset=key_columns)
            .groupBy(*key_columns)
            .agg(F.min("drop_id").alias("drop_id"))
        )
        new_files_df = first_drops_df.join(
            self.files.read(batch_id), key_columns, "left_anti"
        )
        decoded_df = checkpoint(
            workbooks.decode_workbooks(
                batch_df.select("drop_id", "content").join(new_files_df, "drop_id")
            )
        )

        writes = {
            "products": lambda: self.products.write(
                batch_id, workbooks.extract_product_rows(decoded_df, key_columns)
            ),
            "transactions": lambda: self.transactions.write(
                batch_id, workbooks.extract_transaction_rows(decoded_df, key_columns)
            ),
            "files": lambda: self.files.write(batch_id, _summarize_files(decoded_df)),
        }
        run_concurrently(self.spark, writes)

        rejected_df = self.files.read(batch_id + 1).filter("reason IS NOT NULL")
        delivery_status_df = join_lookup(deliveries_df, rejected_df, key_columns)
        reason = F.when(F.isnull("content_sha256"), "no content").otherwise(
            F.col("reason")
        )
        self.quarantine.write(
            batch_id,
            delivery_status_df.withColumn("reason", reason).filter(
                "reason IS NOT NULL"
            ),
        )

    def result(self) -> DataFrame:
        """Return the delivery count, acceptance status and ingested row counts for each distinct file."""
        delivery_counts_df = (
            self.deliveries.read()
            .groupBy(*FILE_KEY)
            .agg(F.count("*").alias("deliveries"))
        )
        files_df = self.files.read().join(delivery_counts_df, list(FILE_KEY))
        return files_df.select(
            *FILE_KEY,
            "deliveries",
            F.isnull("reason").alias("accepted"),
            *ROW_COUNT_SHEETS,
        )


def _summarize_files(decoded_df: DataFrame) -> DataFrame:
    count_exprs = [
        F.expr(
            f"sum(IF(accepted AND sheet_name = '{sheet.name}', data_rows, 0)) AS {name}"
        )
        for name, sheet in ROW_COUNT_SHEETS.items()
    ]
    return (
        decoded_df.filter("sheet_row IS NULL")
        .groupBy(*FILE_KEY)
        .agg(*count_exprs, workbooks.rejection_reason())
    )
