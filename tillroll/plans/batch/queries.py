"""Batch pipeline entry points. Each returns the row counts and revenue of the 19 published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import number_rows
from tillroll.plans.batch.run import summarize_outputs, run_batch
from tillroll.schema import BUSINESS_COLUMNS, FEEDS, PRODUCT_COLUMNS, PRODUCTS
from tillroll.session import checkpoint, new_scratch_path
from tillroll.sources import workbooks
from tillroll.sources.publish import write_table
from tillroll.sources.tables import read_tables
from tillroll.sources.xlsx import ROW_NUMBER_LIMIT


def run_retail_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the flat fact table, KPI report, star schema and data quality report from the three raw tables."""
    feeds = read_tables(spark, data_dir, *FEEDS, PRODUCTS)
    products_df = feeds.pop(PRODUCTS)
    return summarize_outputs(
        run_batch(feeds, products_df, output_dir or new_scratch_path(spark, "batch"))
    )


def run_workbook_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch pipeline on workbooks.

    ``data_dir`` is a directory containing the file drops table, an xlsx file, or a directory of xlsx files.
    Corresponding sheets are concatenated across drops in arrival order, so a resent file is deduplicated. Each
    sale is priced from the product sheet of its own drop, and headers are matched by name or keyword.
    Rejected drops are written to ``audit/rejected_drops``. Nothing is published if all drops are rejected, and
    nothing at all is written if a sheet is missing a required column.
    """
    output_path = output_dir or new_scratch_path(spark, "batch")
    drops_df = workbooks.load_drops(spark, data_dir)
    arrival_order_df = number_rows(
        drops_df.select("received_at", "drop_id"), ["received_at", "drop_id"], "arrival"
    )
    decoded_df = workbooks.decode_workbooks(drops_df, workbooks.KEYWORD_MATCH_LAYOUTS)
    decoded_df = join_lookup(
        decoded_df, arrival_order_df.drop("received_at"), ["drop_id"]
    )
    decoded_df = checkpoint(
        decoded_df.withColumn(
            "row_id", F.col("arrival") * ROW_NUMBER_LIMIT + F.col("sheet_row")
        )
    )
    workbooks.check_headers(decoded_df)
    rejected_df = write_table(
        workbooks.get_rejected_drops(decoded_df), f"{output_path}/audit/rejected_drops"
    )
    if decoded_df.filter("accepted").isEmpty() and (
        rejected_drop := rejected_df.first()
    ):
        raise InputError(
            f"No workbook can be used; {rejected_drop.file_name}: {rejected_drop.reason}"
        )

    transactions_df = workbooks.extract_transaction_rows(decoded_df, ["row_id"])
    feeds = {
        name: transactions_df.filter(F.col("data_source") == name).select(
            "row_id", *BUSINESS_COLUMNS
        )
        for name in FEEDS
    }
    products_df = workbooks.extract_product_rows(decoded_df, ["row_id"]).select(
        "row_id", *PRODUCT_COLUMNS
    )
    return summarize_outputs(
        run_batch(
            feeds,
            products_df,
            output_path,
            price_list=F.expr(f"row_id DIV {ROW_NUMBER_LIMIT}"),
        )
    )
