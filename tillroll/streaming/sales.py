"""Streaming jobs that clean and price the sales feeds.

Duplicates must be detected however late they arrive. Spark's streaming deduplication would keep every row in its
state store indefinitely and shuffle all duplicates of a row to one task. Instead, these jobs deduplicate each
micro-batch first, then compare it with the stored fingerprints for the months it covers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_AMOUNT
from tillroll.plans.incremental.fact_store import REQUIRED_COLUMNS, FactStore
from tillroll.plans.incremental.fingerprints import FingerprintIndex, flag_duplicates
from tillroll.plans.sales.cleaning import deduplicate_feeds, keep_positive
from tillroll.plans.sales.fact import transform_sales
from tillroll.plans.sales.products import build_product_lookup
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.stored import AppendTable, TotalsTable
from tillroll.streaming.job import StreamJob

MONTH_KEY = {
    "transaction_year": "int",
    "transaction_month": "int",
    "category_standard": "string",
}


class MaskedRowsJob(StreamJob):
    """Masks and prices each distinct row with a valid quantity and appends it to an analyst-facing table.

    The table is append-only, so a failed payment attempt is retained even after a later attempt succeeds.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self.lookup = build_product_lookup(products, stored=True)
        self.rows = AppendTable(spark, f"{folder}/published/masked_rows", SALE_COLUMNS)
        self.fingerprints = FingerprintIndex(spark, f"{folder}/fingerprints")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_duplicates(
            keep_positive(deduplicate_feeds(batch_df)),
            self.fingerprints.take_in(batch_df, batch_id),
        )
        self.rows.write(
            batch_id, transform_sales(flagged_df.filter("NOT is_copy"), self.lookup)
        )

    def result(self) -> DataFrame:
        return self.rows.read()


class MonthlyRevenueJob(StreamJob):
    """Aggregates sales and revenue by month and category. A failed payment counts until a successful one supersedes it.

    Each micro-batch is merged into a narrow fact table, and the resulting inserts and retractions update the totals.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self.lookup = build_product_lookup(products, stored=True)
        self.sales = FactStore(spark, f"{folder}/sales", REQUIRED_COLUMNS)
        columns = {**MONTH_KEY, "sale_count": "bigint", "revenue": TOTAL_AMOUNT}
        self.months = TotalsTable(
            spark, f"{folder}/monthly_revenue", columns, MONTH_KEY
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.sales.merge(batch_df, batch_id, self.lookup)
        inserted_df = changes.added.selectExpr(
            *MONTH_KEY, "1 AS sale_count", "coalesce(revenue, 0) AS revenue"
        )
        retracted_df = changes.withdrawn.selectExpr(
            *MONTH_KEY, "-1 AS sale_count", "coalesce(-revenue, 0) AS revenue"
        )
        self.months.add(batch_id, inserted_df.union(retracted_df))

    def result(self) -> DataFrame:
        return self.months.read().filter("sale_count > 0")
