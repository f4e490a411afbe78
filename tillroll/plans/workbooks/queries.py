"""Entry points that validate, ingest and price workbook drops.

``data_dir`` is a directory of input tables including the drops table, a directory of xlsx files, or one xlsx file.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.sales.fact import build_sales
from tillroll.session import checkpoint, new_scratch_path, run_concurrently
from tillroll.sources import workbooks
from tillroll.sources.flat_csv import write_flat_csv
from tillroll.sources.publish import write_tables
from tillroll.sources.workbooks import decode_workbooks, load_drops


def check_workbook_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each drop contains the three expected sheets, along with their sizes and headers."""
    return workbooks.get_sheet_checks(
        decode_workbooks(load_drops(spark, data_dir), workbooks.SUMMARY_ONLY_LAYOUTS)
    )


def ingest_workbook_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw transaction rows to ``raw_transactions`` and return them. Also writes ``rejected_drops``."""
    decoded = checkpoint(decode_workbooks(load_drops(spark, data_dir)))
    landing_dir = output_dir or new_scratch_path(spark, "landing")
    return _write_landing_table(
        decoded,
        "raw_transactions",
        workbooks.extract_transaction_rows(decoded),
        landing_dir,
    )


def ingest_workbook_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw product rows to ``raw_products`` and return them. Also writes ``rejected_drops``."""
    decoded = checkpoint(
        decode_workbooks(load_drops(spark, data_dir), workbooks.PRODUCT_ONLY_LAYOUTS)
    )
    return _write_landing_table(
        decoded,
        "raw_products",
        workbooks.extract_product_rows(decoded),
        output_dir or new_scratch_path(spark, "landing"),
    )


def workbooks_to_flat_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the flat fact table from accepted drops, each cleaned separately and priced from its own product sheet.

    All drops share one query plan, with ``drop_id`` as part of every key. The result is published as CSV to
    ``published/flat_fact``; the raw transactions and rejected drops are written to ``audit``.
    """
    base_dir = output_dir or new_scratch_path(spark, "workbooks")
    decoded = checkpoint(decode_workbooks(load_drops(spark, data_dir)))
    transactions = workbooks.extract_transaction_rows(decoded)

    def publish_flat_fact() -> DataFrame:
        feeds = transactions.withColumnRenamed("sheet_row", "row_id")
        products = workbooks.extract_product_rows(decoded).withColumnRenamed(
            "sheet_row", "row_id"
        )
        sales = checkpoint(
            build_sales(feeds, products, scope=["drop_id"]).withColumnRenamed(
                "row_id", "sheet_row"
            )
        )
        write_flat_csv(sales, f"{base_dir}/published/flat_fact")
        return sales

    def write_audit_tables() -> DataFrame:
        return _write_landing_table(
            decoded, "raw_transactions", transactions, f"{base_dir}/audit"
        )

    return run_concurrently(
        spark, {"sales": publish_flat_fact, "audit": write_audit_tables}
    )["sales"]


def _write_landing_table(
    decoded: DataFrame, name: str, df: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``df`` as the table ``name`` alongside ``rejected_drops``, and return the table ``name``."""
    return write_tables(
        {name: df, "rejected_drops": workbooks.get_rejected_drops(decoded)}, output_dir
    )[name]
