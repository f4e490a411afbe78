"""Entry points for the individual sales preparation stages and the end-to-end flat fact pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_parse_method, parse_dayfirst_date
from tillroll.functions.money import total
from tillroll.operators.fill import forward_fill
from tillroll.plans.sales import counts, fact
from tillroll.plans.sales.cleaning import classify_rows, extract_valid_sales
from tillroll.plans.sales.outlet import price_outlet_sales
from tillroll.plans.sales.products import (
    clean_products,
    flag_lookup_rows,
    build_product_lookup,
)
from tillroll.plans.sales.sheets import clean_sheet
from tillroll.schema import BUSINESS_COLUMNS, FEEDS, LISTINGS, OUTLET_FEED
from tillroll.session import checkpoint, new_scratch_path
from tillroll.sources.flat_csv import read_flat_csv, write_flat_csv
from tillroll.sources.tables import (
    load_feeds,
    load_inputs,
    load_products,
    read_table,
    read_tables,
    union_feeds,
)


def build_flat_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, mask and price both feeds, publish the sales as CSV in ``flat_fact`` and return them."""
    sales = checkpoint(fact.load_sales(spark, data_dir))
    write_flat_csv(sales, f"{output_dir or new_scratch_path(spark, 'flat')}/flat_fact")
    counts.log_counts("Flat fact", counts.shape(sales))
    return sales


def reload_flat_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the flat fact table as CSV and read it back with its schema, as a dashboard would."""
    path = f"{output_dir or new_scratch_path(spark, 'flat')}/flat_fact"
    write_flat_csv(fact.load_sales(spark, data_dir), path)
    return read_flat_csv(spark, path)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates, superseded failures and invalid quantities from each feed, and log per-stage counts."""
    classified = checkpoint(classify_rows(load_feeds(spark, data_dir)))
    counts.log_counts("Cleaning", counts.cleaning_funnel(classified))
    sales = extract_valid_sales(classified).withColumn(
        "payment_status", fact.standard_labels()["payment_status"]
    )
    return sales.select("data_source", "row_id", *BUSINESS_COLUMNS)


def clean_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the product master and flag the row used to price each product with ``is_lookup``."""
    return flag_lookup_rows(clean_products(load_products(spark, data_dir)))


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical category, product, channel, payment method and status of every raw row."""
    standardized = fact.standardize_columns(load_feeds(spark, data_dir))
    return standardized.select("data_source", "row_id", *fact.standard_labels())


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date, calendar columns and parse method (serial, string or failed) of every raw row."""
    return fact.parse_dates(load_feeds(spark, data_dir)).select(
        "data_source",
        "row_id",
        date_parse_method("transaction_date", "transaction_date_parsed").alias(
            "date_kind"
        ),
        "transaction_date_parsed",
        "transaction_year",
        "transaction_month",
        "transaction_month_name",
        "transaction_quarter",
    )


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices in the raw feeds from the product master, and log imputed and still-missing counts."""
    feeds, products = load_inputs(spark, data_dir)
    priced = fact.impute_prices(
        fact.enrich_products(feeds, build_product_lookup(products))
    )
    columns = (
        "data_source",
        "row_id",
        "product_id",
        "price",
        "needed_price",
        "category_standard",
        "standard_price",
    )
    prices = checkpoint(priced.select(*columns))
    counts.log_counts("Prices", counts.price_imputation_counts(prices))
    return prices


def mask_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer columns of every raw row, with the email address and phone number pseudonymized."""
    masked = fact.mask_contacts(load_feeds(spark, data_dir))
    return masked.select(
        "data_source",
        "row_id",
        "customer_id",
        "customer_name",
        "email_masked",
        "phone_masked",
    )


def conform_and_stack_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw feeds of all three sales systems to a common schema and union them, tagged by source."""
    feeds = union_feeds(
        read_tables(spark, data_dir, *FEEDS, OUTLET_FEED), export_columns=()
    )
    return feeds.select("data_source", *BUSINESS_COLUMNS)


def outlet_feed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet feed's sale count and revenue per product."""
    lookup = build_product_lookup(load_products(spark, data_dir))
    sales = price_outlet_sales(
        read_table(spark, data_dir, OUTLET_FEED), OUTLET_FEED, lookup
    )
    return sales.groupBy("product_id", "category_standard").agg(
        F.count("*").alias("sale_count"), total("revenue").alias("revenue")
    )


def clean_listing_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the product listings with the generic sheet cleaner."""
    return clean_sheet(read_table(spark, data_dir, LISTINGS))


def forward_fill_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's parsed date, before and after forward-filling within its product."""
    listings = read_table(spark, data_dir, LISTINGS)
    parsed = listings.select(
        "row_id", "product_id", parse_dayfirst_date("listed_date").alias("own_date")
    )
    return forward_fill(
        parsed.withColumn("filled_date", F.col("own_date")),
        ["filled_date"],
        "row_id",
        ["product_id"],
    )
