"""Entry points that build the star schema and each of its tables from the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ordering import number_rows
from tillroll.plans.sales.cleaning import filter_valid_sales
from tillroll.plans.sales.fact import build_sales, load_sales, sale_date
from tillroll.plans.sales.products import clean_products, select_lookup_rows
from tillroll.plans.star import storage, tables
from tillroll.plans.star.relationships import find_key_violations
from tillroll.session import checkpoint, new_scratch_path
from tillroll.sources.tables import load_feeds, load_inputs, load_products


def publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table, three dimensions and KPI summary for dashboards, and return the written fact table."""
    return storage.build_star_schema(
        spark, data_dir, output_dir or new_scratch_path(spark, "star")
    )[storage.FACT]


def check_star_relationships(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Return keys that violate a many-to-one relationship. Builds a new star schema if ``star_dir`` is omitted."""
    return find_key_violations(
        storage.read_or_build_star_schema(spark, data_dir, star_dir)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, including products with no sales."""
    return tables.dim_product(clean_products(load_products(spark, data_dir)))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the first sale to the last."""
    return tables.dim_date(
        filter_valid_sales(load_feeds(spark, data_dir)).select(
            sale_date().alias("date")
        )
    )


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension from cities with at least one sale, assigning sequential ids."""
    return tables.dim_city(filter_valid_sales(load_feeds(spark, data_dir)))


def fact_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its row number in the date-ordered export."""
    fact = tables.fact_transactions(load_sales(spark, data_dir))
    # Checkpoint because the sort reads its input twice, first to sample the range partition bounds.
    projected = checkpoint(
        fact.select("data_source", "row_id", "date", "transaction_id", "revenue")
    )
    numbered = number_rows(projected, tables.date_order())
    return numbered.select(
        "data_source", "row_id", "sort_order", "date", "transaction_id", "revenue"
    )


def star_joined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every sale to its product, date and city attributes for analysis by any dimension."""
    feeds, products = load_inputs(spark, data_dir)
    fact = tables.fact_transactions(build_sales(feeds, products))
    join_keys = ("product_id", "category", "standard_price", "date", "city")
    fact = checkpoint(fact.select("data_source", "row_id", *join_keys, "revenue"))
    dimensions = {
        "dim_product": tables.dim_product(select_lookup_rows(clean_products(products))),
        "dim_date": tables.dim_date(fact),
        "dim_city": tables.dim_city(fact),
    }
    return tables.join_star(fact, dimensions).select(
        "data_source",
        "row_id",
        "dim_product_name",
        "dim_category",
        "dim_standard_price",
        "date",
        "week_of_year",
        "day_name",
        "is_weekend",
        "city_id",
        "revenue",
    )
