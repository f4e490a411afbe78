"""Entry points that run a streaming job over all available input and return its result.

When rerun with the same ``job_dir``, a job resumes from its checkpoint and reads only new files.
Restrict access to its ``audit`` subdirectory, which may contain raw rows with PII (contact details).
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_scratch_path
from tillroll.sources.tables import REQUIRED_COLUMNS, load_products
from tillroll.streaming.arrivals import read_drop_stream, read_feed_stream
from tillroll.streaming.landing import WorkbookLandingJob
from tillroll.streaming.monitors import ExportQualityMonitor, PaymentOutcomeMonitor
from tillroll.streaming.sales import MaskedRowsJob, MonthlyRevenueJob


def stream_masked_rows(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally deduplicate, mask and price the valid rows of both feeds."""
    folder = job_dir or new_scratch_path(spark, "masked-rows")
    job = MaskedRowsJob(spark, folder, load_products(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir, folder, batches))


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Aggregate monthly revenue by category, handling duplicates and late-arriving sales and successful payments."""
    folder = job_dir or new_scratch_path(spark, "monthly-revenue")
    job = MonthlyRevenueJob(spark, folder, load_products(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir, folder, batches))


def stream_payment_outcomes(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Derive each transaction's payment outcome from attempts that may arrive out of order and weeks apart."""
    folder = job_dir or new_scratch_path(spark, "payment-outcomes")
    return PaymentOutcomeMonitor(spark, folder).catch_up(
        read_feed_stream(spark, data_dir, folder, batches, REQUIRED_COLUMNS)
    )


def stream_export_quality(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Count data quality issues per feed and export week."""
    folder = job_dir or new_scratch_path(spark, "export-quality")
    return ExportQualityMonitor(spark, folder).catch_up(
        read_feed_stream(spark, data_dir, folder, batches, REQUIRED_COLUMNS)
    )


def stream_workbook_landing(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest each distinct workbook once, quarantine invalid ones and return a per-file summary."""
    folder = job_dir or new_scratch_path(spark, "workbook-landing")
    return WorkbookLandingJob(spark, folder).catch_up(
        read_drop_stream(spark, data_dir, folder, batches)
    )
