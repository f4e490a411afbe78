"""Running aggregates over the raw feeds. Each micro-batch upserts the rows that it changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sales.cleaning import PAYMENT_KEY, has_status, is_positive
from tillroll.plans.sales.fact import lacks_price, sale_date
from tillroll.schema import FAILED, SUCCESSFUL
from tillroll.sources.stored import TotalsTable, UpsertTable
from tillroll.streaming.job import StreamJob

# A row is late if it is exported more than this many days after its sale.
LATE_AFTER_DAYS = 14

WEEK_COLUMNS = {
    "data_source": "string",
    "week_start": "date",
    "row_count": "bigint",
    "failed_rows": "bigint",
    "bad_quantity_rows": "bigint",
    "missing_price_rows": "bigint",
    "bad_date_rows": "bigint",
    "late_rows": "bigint",
}
OUTCOME_COLUMNS = {
    "data_source": "string",
    "transaction_id": "string",
    "rows_seen": "bigint",
    "first_failed_on": "date",
    "first_success_on": "date",
    "outcome": "string",
}


class ExportQualityMonitor(StreamJob):
    """Counts data quality issues per feed and export week to detect a degraded source. Weeks start on Monday.

    The aggregate is small, so counts are accumulated directly in the output table. A streaming aggregation would
    open a state store in every shuffle partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.weeks = TotalsTable(
            spark,
            f"{folder}/weekly_quality",
            WEEK_COLUMNS,
            ["data_source", "week_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        metric_conditions = {
            "row_count": F.lit(True),
            "failed_rows": has_status(FAILED),
            "bad_quantity_rows": ~is_positive("quantity"),
            "missing_price_rows": lacks_price(),
            "bad_date_rows": F.isnull("sold_on"),
            "late_rows": F.datediff("exported_on", "sold_on") > LATE_AFTER_DAYS,
        }
        return stream_df.withColumns(
            {"sold_on": sale_date(), "exported_on": F.col("exported_at").cast("date")}
        ).select(
            "data_source",
            F.date_sub("exported_on", F.weekday("exported_on")).alias("week_start"),
            *[
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in metric_conditions.items()
            ],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.weeks.read()


class PaymentOutcomeMonitor(StreamJob):
    """Tracks each transaction's outcome: 'recovered' if it failed and succeeded, in either order; 'open' if neither.

    Spark's state store holds one count and two dates per transaction, regardless of the number of attempts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outcomes = UpsertTable(
            spark, f"{folder}/outcomes", OUTCOME_COLUMNS, PAYMENT_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        exported_on = F.col("exported_at").cast("date")
        grouped_attempts = stream_df.filter("transaction_id IS NOT NULL").groupBy(
            *PAYMENT_KEY
        )
        summary_df = grouped_attempts.agg(
            F.count("*").alias("rows_seen"),
            F.min(F.when(has_status(FAILED), exported_on)).alias("first_failed_on"),
            F.min(F.when(has_status(SUCCESSFUL), exported_on)).alias(
                "first_success_on"
            ),
        )
        failed = F.isnotnull("first_failed_on")
        succeeded = F.isnotnull("first_success_on")
        outcome = (
            F.when(failed & succeeded, "recovered")
            .when(succeeded, SUCCESSFUL)
            .when(failed, FAILED)
        )
        return summary_df.withColumn("outcome", outcome.otherwise("open"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.outcomes.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.outcomes.read()
