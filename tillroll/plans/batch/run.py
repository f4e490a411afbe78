"""Profile, clean, mask and price the inputs once, then publish all outputs concurrently.

<output>/audit/       unmodified raw feeds; restrict access, as they contain PII (contact details)
<output>/published/   flat/ (CSV), kpi/, star/ and quality/, with one directory per table
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.kpis.report import build_kpi_tables, write_kpi_tables
from tillroll.plans.quality.profile import profile_tables
from tillroll.plans.quality.report import prepare_for_audit, build_quality_tables
from tillroll.plans.sales import counts
from tillroll.plans.sales.products import clean_products
from tillroll.plans.star.storage import write_star_schema
from tillroll.schema import PRODUCTS
from tillroll.session import run_concurrently
from tillroll.sources.flat_csv import read_flat_csv, write_flat_csv
from tillroll.sources.publish import publish_tables, summarize_tables, write_tables
from tillroll.sources.tables import find_missing_columns, conform_products, union_feeds

PublishedTables = Mapping[str, Mapping[str, DataFrame]]


def run_batch(
    raw_feeds: Mapping[str, DataFrame],
    raw_products: DataFrame,
    output_dir: str,
    price_list: Column | None = None,
) -> PublishedTables:
    """Run the batch pipeline on any number of feeds and return the published tables by group and name.

    A missing column raises before anything is written. Existing or partially written tables are overwritten.
    If the products span several price lists, ``price_list`` is an expression over ``row_id`` that identifies the
    price list of each product and each sale.
    """
    spark = raw_products.sparkSession
    published_dir = f"{output_dir}/published"
    feeds = union_feeds(raw_feeds)
    products = conform_products(raw_products)
    sources = list(raw_feeds)
    scope_columns = {} if price_list is None else {"price_list": price_list}
    cleaned_products = clean_products(
        products.withColumns(scope_columns), list(scope_columns)
    )

    ingestion_tasks = {
        "snapshot": lambda: write_tables(raw_feeds, f"{output_dir}/audit"),
        "profile": lambda: counts.log_counts(
            "Profile", profile_tables({PRODUCTS: raw_products, **raw_feeds})
        ),
        "prepare": lambda: prepare_for_audit(feeds, products, scope_columns),
    }
    flagged_feeds, sales = run_concurrently(spark, ingestion_tasks)["prepare"]
    counts.log_counts("Cleaning", counts.cleaning_funnel(flagged_feeds, sources))

    def publish_flat() -> dict[str, DataFrame]:
        write_flat_csv(sales, f"{published_dir}/flat/flat_fact")
        return {"flat_fact": read_flat_csv(spark, f"{published_dir}/flat/flat_fact")}

    publish_tasks = {
        "flat": publish_flat,
        "kpi": lambda: write_kpi_tables(
            build_kpi_tables(sales.drop(*find_missing_columns(raw_feeds))),
            f"{published_dir}/kpi",
        ),
        "star": lambda: write_star_schema(
            sales, cleaned_products, f"{published_dir}/star"
        ),
        "quality": lambda: publish_tables(
            build_quality_tables(flagged_feeds, sales, sources),
            f"{published_dir}/quality",
        ),
    }
    return run_concurrently(spark, publish_tasks)


def summarize_outputs(published: PublishedTables) -> DataFrame:
    """Return each published table's row count and total revenue (null if it has no ``revenue`` column)."""
    tables = {
        f"{group}/{name}": table
        for group, group_tables in published.items()
        for name, table in group_tables.items()
    }
    revenue_exprs = {
        name: F.col("revenue")
        for name, table in tables.items()
        if "revenue" in table.columns
    }
    return summarize_tables(tables, revenue_exprs).selectExpr(
        "split_part(name, '/', 1) AS output_group",
        "split_part(name, '/', 2) AS table_name",
        "row_count",
        "amount AS revenue_total",
    )
