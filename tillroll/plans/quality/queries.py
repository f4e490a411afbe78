"""Entry points that run the data quality profiles, audits and checks on the raw input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.quality import (
    payments,
    products,
    profile,
    report,
    sketches,
    validation,
)
from tillroll.plans.sales import counts, fact
from tillroll.plans.sales.cleaning import classify_rows, filter_valid_sales
from tillroll.plans.sales.products import build_product_lookup
from tillroll.schema import FEEDS, LISTINGS, PRODUCTS
from tillroll.session import new_scratch_path
from tillroll.sources.publish import publish_tables
from tillroll.sources.tables import load_feeds, load_inputs, read_tables

RAW_PREVIEW_ROWS, FACT_PREVIEW_ROWS = 3, 5


def publish_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four audit tables and return every written cell as a string."""
    feeds, master = load_inputs(spark, data_dir)
    tables = report.build_quality_tables(*report.prepare_for_audit(feeds, master))
    return report.unpivot_report(
        publish_tables(tables, output_dir or new_scratch_path(spark, "quality"))
    )


def raw_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine audit metrics for each raw feed and the final fact table."""
    return report.raw_vs_clean(classify_rows(load_feeds(spark, data_dir)))


def category_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw category value with its standardised label to help identify unmapped values."""
    return report.category_mapping_audit(load_feeds(spark, data_dir))


def date_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw date formats, the sales without a parsed date and the date range."""
    feeds = load_feeds(spark, data_dir)
    return report.date_parse_summary(feeds, fact.parse_dates(filter_valid_sales(feeds)))


def null_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the final fact table."""
    return profile.null_analysis(fact.load_sales(spark, data_dir))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column types and null counts of the three inputs before cleaning."""
    return profile.profile_tables(read_tables(spark, data_dir, PRODUCTS, *FEEDS))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each input and the first five of the fact table, excluding PII columns."""
    feeds, master = load_inputs(spark, data_dir)
    raw_tables = {
        PRODUCTS: master,
        **{name: feeds.filter(F.col("data_source") == name) for name in FEEDS},
    }
    previews = {
        name: profile.get_first_rows(df, RAW_PREVIEW_ROWS, ["row_id"])
        for name, df in raw_tables.items()
    }
    first_sales = profile.get_first_rows(
        filter_valid_sales(feeds), FACT_PREVIEW_ROWS, ["data_source", "row_id"]
    )
    previews["flat_fact"] = fact.transform_sales(
        first_sales, build_product_lookup(master)
    )
    return profile.preview_tables(previews, FACT_PREVIEW_ROWS)


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct labels of each cleaned feed."""
    return profile.value_domains(filter_valid_sales(load_feeds(spark, data_dir)))


def dimension_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repairs that sheet cleaning makes to the product master and the listings."""
    return profile.sheet_repair_counts(read_tables(spark, data_dir, PRODUCTS, LISTINGS))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning stage, per feed."""
    return counts.cleaning_funnel(classify_rows(load_feeds(spark, data_dir)))


def date_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dates were parsed and the resulting date range for each cleaned feed."""
    return counts.date_provenance(
        fact.parse_dates(filter_valid_sales(load_feeds(spark, data_dir)))
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product master's coverage of the products and missing prices in each cleaned feed."""
    feeds, master = load_inputs(spark, data_dir)
    return counts.lookup_coverage(
        fact.impute_prices(
            fact.enrich_products(
                filter_valid_sales(feeds), build_product_lookup(master)
            )
        )
    )


def validate_feed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows to passed and quarantined partitions, and return one row per rule violation."""
    feeds = read_tables(spark, data_dir, *FEEDS, PRODUCTS)
    master = feeds.pop(PRODUCTS)
    validated = validation.add_rule_violations(feeds, master)
    quarantined = validation.write_validation_results(
        validated, f"{output_dir or new_scratch_path(spark, 'validation')}/feed_rows"
    )
    return quarantined.select(
        "data_source", "row_id", F.explode("broken_rules").alias("rule")
    )


def removed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row removed by cleaning, with the reason and the row that superseded it."""
    return payments.audit_removed_rows(load_feeds(spark, data_dir))


def failed_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment failures and recoveries per payment method and channel."""
    return payments.failure_rates(classify_rows(load_feeds(spark, data_dir)))


def cross_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transactions found in both feeds, which are double-counted because feeds are cleaned separately."""
    return payments.reconcile_feeds(fact.load_sales(spark, data_dir))


def restated_monthly_revenue(
    spark: SparkSession, data_dir: str, earlier_run: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Report how late-arriving sales and successful payments have changed monthly revenue since ``earlier_run``."""
    feeds, master = load_inputs(spark, data_dir, ("row_id", "exported_at"))
    return payments.restate_months(feeds, build_product_lookup(master), earlier_run)


def category_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue for each mismatched pair of transaction and product master categories."""
    return products.category_disagreements(fact.load_sales(spark, data_dir))


def price_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows whose recorded price is negative or far from the product's median."""
    return products.find_price_outliers(filter_valid_sales(load_feeds(spark, data_dir)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction, customer and product counts, per city and overall."""
    return sketches.estimate_distinct_counts(load_feeds(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's selling price quartiles, for comparison with its standard price."""
    return sketches.estimate_price_quartiles(load_feeds(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear in at least 0.5% of the raw rows with a product ID and a positive quantity."""
    return sketches.find_frequent_products(load_feeds(spark, data_dir))
