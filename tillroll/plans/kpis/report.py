"""The KPI report as a set of tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import (
    TOTAL_AMOUNT,
    format_count,
    format_percent,
    format_rupees,
)
from tillroll.operators.reshape import union_sources
from tillroll.plans.kpis import breakdowns
from tillroll.plans.kpis.headlines import cover_summary
from tillroll.session import run_concurrently
from tillroll.sources.publish import empty_if_published, publish_tables

log = logging.getLogger(__name__)

SUMMARY = "summary"


@dataclass(frozen=True)
class KpiTable:
    """A KPI table definition: its builder, required fact columns and display format."""

    build: Callable[[DataFrame], DataFrame]
    needs: Sequence[str]
    label: str
    amount: str = "revenue"
    display: Callable[[str], Column] = format_rupees


KPI_TABLES = {
    "revenue_by_category": KpiTable(
        breakdowns.revenue_by_category, ["category"], "category"
    ),
    "revenue_by_city": KpiTable(breakdowns.revenue_by_city, ["city"], "city"),
    "revenue_by_month": KpiTable(
        breakdowns.revenue_by_month,
        breakdowns.MONTH_COLUMNS,
        "format_string('%04d-%02d', transaction_year, transaction_month)",
    ),
    "top_products_by_revenue": KpiTable(
        breakdowns.revenue_by_product, ["product_name"], "product"
    ),
    "revenue_by_payment_method": KpiTable(
        breakdowns.revenue_by_payment_method, ["payment_method"], "payment_method"
    ),
    "revenue_by_channel": KpiTable(
        breakdowns.revenue_by_channel, ["purchase_location"], "channel"
    ),
    "avg_discount_by_category": KpiTable(
        breakdowns.avg_discount_by_category,
        ["category", "discount"],
        "category",
        "avg_discount_pct",
        format_percent,
    ),
    "total_orders_by_city": KpiTable(
        breakdowns.orders_by_city,
        ["city", "transaction_id"],
        "city",
        "total_orders",
        format_count,
    ),
}

KPI_INPUT_COLUMNS = (
    "revenue",
    *dict.fromkeys(name for table in KPI_TABLES.values() for name in table.needs),
)


def build_kpi_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """Build the summary and every KPI table whose columns exist. Materialize ``sales`` first: each table reads it."""
    builders = {SUMMARY: partial(cover_summary, sales)}
    for name, table in KPI_TABLES.items():
        if missing_columns := [
            column for column in table.needs if column not in sales.columns
        ]:
            log.warning(
                "Leaving out %s: the sales have no %s", name, ", ".join(missing_columns)
            )
        else:
            builders[name] = partial(table.build, sales)
    return run_concurrently(sales.sparkSession, builders)


def write_kpi_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish the tables, truncating any previously published table that is now skipped to avoid stale data."""
    published = publish_tables(tables, output_dir)
    for name in KPI_TABLES.keys() - tables.keys():
        empty_if_published(tables[SUMMARY].sparkSession, f"{output_dir}/{name}")
    return published


def format_report_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the KPI tables into rows with a label, an amount and a formatted display value."""
    formatted = {
        name: tables[name].select(
            F.expr(table.label).alias("label"),
            F.col(table.amount).cast(TOTAL_AMOUNT).alias("amount"),
            table.display(table.amount).alias("display_value"),
            "sort_order",
        )
        for name, table in KPI_TABLES.items()
        if name in tables
    }
    return union_sources(formatted, "table_name").select(
        "table_name", "label", "amount", "display_value", "sort_order"
    )
