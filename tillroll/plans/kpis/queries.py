"""Entry points that build each KPI table and the full report from the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.kpis import breakdowns, headlines, report
from tillroll.plans.sales.cleaning import filter_valid_sales
from tillroll.plans.sales.fact import build_sales, load_sales, standardize_columns
from tillroll.schema import FEEDS
from tillroll.session import new_scratch_path, stage
from tillroll.sources.tables import (
    find_missing_columns,
    load_feeds,
    load_products,
    read_tables,
    union_feeds,
)


def publish_kpi_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summary and the KPI tables, and return the written rows formatted for the report.

    A table is skipped if one of its required columns is missing from every feed.
    """
    feeds = read_tables(spark, data_dir, *FEEDS)
    sales = build_sales(union_feeds(feeds), load_products(spark, data_dir))
    kpi_input = stage(
        sales.select(*report.KPI_INPUT_COLUMNS).drop(*find_missing_columns(feeds))
    )
    published = report.write_kpi_tables(
        report.build_kpi_tables(kpi_input), output_dir or new_scratch_path(spark, "kpi")
    )
    return report.format_report_rows(published)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-line revenue, including failed payments that never succeeded, and revenue from successes only."""
    return breakdowns.total_revenue(load_sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories recorded on the transactions by revenue."""
    return breakdowns.revenue_by_category(load_sales(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue."""
    return breakdowns.revenue_by_city(load_sales(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month, in date order."""
    return breakdowns.revenue_by_month(load_sales(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all canonical product names by revenue."""
    return breakdowns.revenue_by_product(load_sales(spark, data_dir))


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by revenue."""
    return breakdowns.revenue_by_payment_method(load_sales(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue split between online, offline and any other channel."""
    return breakdowns.revenue_by_channel(load_sales(spark, data_dir))


def avg_discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean discount per transaction category."""
    return breakdowns.avg_discount_by_category(
        standardize_columns(filter_valid_sales(load_feeds(spark, data_dir)))
    )


def orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by order count."""
    return breakdowns.orders_by_city(filter_valid_sales(load_feeds(spark, data_dir)))


def kpi_cover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four metrics on the cover of the KPI report."""
    return headlines.cover_summary(load_sales(spark, data_dir))


def kpi_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven summary metrics that are published with the star schema."""
    return headlines.executive_summary(load_sales(spark, data_dir))


def kpi_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue, the top city by order count and the peak revenue month."""
    return headlines.highlights(load_sales(spark, data_dir))
