"""Read the raw input tables from a directory with one Parquet dataset, ``<name>.parquet``, per table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import InputError
from tillroll.operators.conform import ColumnSpec, conform_columns, resolve_columns
from tillroll.operators.reshape import union_sources
from tillroll.schema import (
    BUSINESS_COLUMNS,
    EXPORT_COLUMNS,
    FEEDS,
    PRODUCT_COLUMNS,
    PRODUCTS,
)
from tillroll.session import run_concurrently
from tillroll.sources.files import exists

# Keywords for matching a header that differs from the column name. Other columns match on the words in their name.
HEADER_KEYWORDS = {
    "quantity": ("quantity", "qty", "units"),
    "purchase_location": ("location", "channel"),
}

# All of these are needed to clean, price and date a row.
REQUIRED_COLUMNS = (
    "transaction_id",
    "product_id",
    "price",
    "quantity",
    "transaction_date",
    "payment_status",
)


def _build_role(name: str, dtype: str, required: bool) -> ColumnSpec:
    return ColumnSpec(
        name, dtype, HEADER_KEYWORDS.get(name, (name.replace("_", " "),)), required
    )


BUSINESS_ROLES = tuple(
    _build_role(name, dtype, name in REQUIRED_COLUMNS)
    for name, dtype in BUSINESS_COLUMNS.items()
)
PRODUCT_ROLES = tuple(
    _build_role(name, dtype, True) for name, dtype in PRODUCT_COLUMNS.items()
)
EXPORT_ROLES = {
    name: ColumnSpec(name, dtype, required=True)
    for name, dtype in EXPORT_COLUMNS.items()
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise InputError(f"The input table {name} is missing at {path}")
    return spark.read.parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables without transforming them, listing their files concurrently."""
    return run_concurrently(
        spark, {name: partial(read_table, spark, data_dir, name) for name in names}
    )


def check_schema(df: DataFrame, expected_types: Mapping[str, str], name: str) -> None:
    """Validate the schema, raising an error that lists every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')} and should be {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column, "").removesuffix("_ntz")
        != dtype.removesuffix("_ntz")
    ]
    if errors:
        raise InputError(f"{name}: {'; '.join(errors)}")


def union_feeds(
    feeds: Mapping[str, DataFrame],
    export_columns: Sequence[str] = ("row_id",),
    header_overrides: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Union the feeds into one table with ``export_columns``, the business columns and ``data_source``.

    Columns are matched by name or keyword and cast to their types; NaN becomes null. ``header_overrides`` gives,
    per feed and column, any source header that can't be matched that way.
    """
    specs = (*[EXPORT_ROLES[name] for name in export_columns], *BUSINESS_ROLES)
    return union_sources(
        {
            name: conform_columns(df, specs, (header_overrides or {}).get(name), name)
            for name, df in feeds.items()
        }
    )


def find_missing_columns(feeds: Mapping[str, DataFrame]) -> list[str]:
    """Return the optional business columns that are missing from every feed."""
    matched = {
        col
        for name, df in feeds.items()
        for col in resolve_columns(df.columns, BUSINESS_ROLES, table=name)
    }
    return [name for name in BUSINESS_COLUMNS if name not in matched]


def conform_products(products_df: DataFrame) -> DataFrame:
    """Conform the product sheet to ``row_id`` and the four product columns."""
    return conform_columns(
        products_df, (EXPORT_ROLES["row_id"], *PRODUCT_ROLES), table=PRODUCTS
    )


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the raw rows of both sales feeds."""
    return union_feeds(read_tables(spark, data_dir, *FEEDS))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows of the product master."""
    return conform_products(read_table(spark, data_dir, PRODUCTS))


def load_inputs(
    spark: SparkSession, data_dir: str, export_columns: Sequence[str] = ("row_id",)
) -> tuple[DataFrame, DataFrame]:
    """Load the unioned sales feeds and the product master, both raw."""
    tables = read_tables(spark, data_dir, *FEEDS, PRODUCTS)
    products_df = conform_products(tables.pop(PRODUCTS))
    return union_feeds(tables, export_columns), products_df
