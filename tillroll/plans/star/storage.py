"""Write and read the published star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import InputError
from tillroll.plans.kpis.headlines import executive_summary
from tillroll.plans.sales.fact import build_sales
from tillroll.plans.sales.products import clean_products
from tillroll.plans.star import tables
from tillroll.schema import FLAT_FACT_COLUMNS, to_ddl
from tillroll.session import new_scratch_path, run_concurrently, stage
from tillroll.sources.files import is_write_complete, list_names
from tillroll.sources.publish import publish_table
from tillroll.sources.tables import load_inputs

FACT = "fact_transactions"
# Maps each dimension to its join key in the fact table.
DIMENSION_KEYS = {"dim_product": "product_id", "dim_date": "date", "dim_city": "city"}


def write_star_schema(
    sales: DataFrame, cleaned_products: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the five tables and return them as written. Materialize ``sales`` first, as four of them read it.

    The fact table is partitioned by year and sorted by date within files, enabling data skipping on date filters.
    """
    fact = tables.fact_transactions(sales)
    sort_keys = tables.date_order()
    sorted_fact = fact.repartitionByRange(*sort_keys).sortWithinPartitions(
        "transaction_year", *sort_keys
    )
    return run_concurrently(
        sales.sparkSession,
        {
            FACT: lambda: publish_table(
                sorted_fact, f"{output_dir}/{FACT}", ["transaction_year"]
            ),
            "dim_product": lambda: publish_table(
                tables.dim_product(cleaned_products), f"{output_dir}/dim_product"
            ),
            "dim_date": lambda: publish_table(
                tables.dim_date(fact), f"{output_dir}/dim_date"
            ),
            "dim_city": lambda: publish_table(
                tables.dim_city(fact), f"{output_dir}/dim_city"
            ),
            "kpi_summary": lambda: publish_table(
                executive_summary(sales), f"{output_dir}/kpi_summary"
            ),
        },
    )


def read_star_schema(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """Read the published fact and dimension tables.

    Raises ``InputError`` if a table is missing, is partially written or lacks a key column.
    """
    keys = {
        FACT: list(DIMENSION_KEYS.values()),
        **{name: [key] for name, key in DIMENSION_KEYS.items()},
    }
    if missing := [
        name for name in keys if not is_write_complete(spark, f"{star_dir}/{name}")
    ]:
        raise InputError(f"The star schema in {star_dir} lacks {', '.join(missing)}")
    # An empty fact table has no data files to infer a schema from.
    tables_with_files = [
        name for name in keys if list_names(spark, f"{star_dir}/{name}")
    ]
    star = run_concurrently(
        spark,
        {
            name: partial(spark.read.parquet, f"{star_dir}/{name}")
            for name in tables_with_files
        },
    )
    if missing := [
        f"{name}.{key}"
        for name, table in star.items()
        for key in keys[name]
        if key not in table.columns
    ]:
        raise InputError(
            f"The star schema in {star_dir} lacks the column {', '.join(missing)}"
        )
    fact_schema = to_ddl(
        {
            name: FLAT_FACT_COLUMNS[source]
            for name, source in tables.FACT_COLUMNS.items()
        }
    )
    return star | {
        FACT: spark.read.schema(fact_schema)
        .parquet(f"{star_dir}/{FACT}")
        .select(*tables.FACT_COLUMNS)
    }


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Build and publish the star schema from the raw input tables, and return its tables as written."""
    feeds, products = load_inputs(spark, data_dir)
    sales = stage(build_sales(feeds, products).select(*tables.FACT_COLUMNS.values()))
    return write_star_schema(sales, clean_products(products), output_dir)


def read_or_build_star_schema(
    spark: SparkSession, data_dir: str, star_dir: str | None
) -> dict[str, DataFrame]:
    """Read the star schema in ``star_dir``, or build one from the raw tables in a scratch path if it is None."""
    if star_dir is None:
        return build_star_schema(spark, data_dir, new_scratch_path(spark, "star"))
    return read_star_schema(spark, star_dir)
