"""Build and join the fact and dimension tables of the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns, week_columns
from tillroll.operators.calendar import get_date_range, explode_date_range
from tillroll.operators.dedupe import keep_first_per_key
from tillroll.operators.joins import broadcast_if_fits, join_lookup
from tillroll.operators.ordering import number_rows

# Maps each fact table column to its source column in the flat fact table.
FACT_COLUMNS = {
    "row_id": "row_id",
    "transaction_id": "transaction_id",
    "customer_id": "customer_id",
    "customer_name": "customer_name",
    "product_id": "product_id",
    "product_name": "product_name",
    "transaction_category": "category",
    "category": "category_standard",
    "channel": "purchase_location",
    "city": "city",
    "date": "transaction_date_parsed",
    "transaction_year": "transaction_year",
    "transaction_month": "transaction_month",
    "transaction_month_name": "transaction_month_name",
    "transaction_quarter": "transaction_quarter",
    "quantity": "quantity",
    "price": "price",
    "standard_price": "standard_price",
    "discount": "discount",
    "payment_method": "payment_method",
    "data_source": "data_source",
    "revenue": "revenue",
}


def fact_transactions(sales: DataFrame) -> DataFrame:
    """Select and rename the fact columns, dropping the payment status, raw date and masked contacts.

    In the result, ``category`` comes from the product master.
    """
    input_columns = set(sales.columns)
    return sales.selectExpr(
        *[
            f"{source} AS {name}"
            for name, source in FACT_COLUMNS.items()
            if source in input_columns
        ]
    )


def date_order() -> list:
    """Return sort keys for date order, nulls last. The tie-breakers also let a range shuffle split a skewed date."""
    return [F.asc_nulls_last("date"), "data_source", "row_id"]


def dim_product(cleaned_products: DataFrame) -> DataFrame:
    """Return the distinct cleaned products. An id with conflicting values in the master has one row per variant."""
    return cleaned_products.selectExpr(
        "product_id", "product_name", "category", "price AS standard_price"
    ).distinct()


def dim_date(fact: DataFrame) -> DataFrame:
    """Build one row per day in the fact table's ``date`` range. Weeks are ISO weeks, and Monday is day 1."""
    return explode_date_range(get_date_range(fact)).withColumns(
        {**calendar_columns("date"), **week_columns("date")}
    )


def dim_city(fact: DataFrame) -> DataFrame:
    """Return the distinct non-null cities, without normalization, numbered from 1 in name order."""
    cities = fact.select("city").filter("city IS NOT NULL").distinct()
    return number_rows(cities, ["city"], "city_id").select("city_id", "city")


def join_star(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], stored: bool = False
) -> DataFrame:
    """Join ``dim_product``, ``dim_date`` and ``dim_city`` to the fact table, preserving its row count.

    Product attributes are prefixed with ``dim_``. If a product id has multiple rows, a sale matches the one it was
    priced from, with ties broken by product name. Null and unmatched keys yield null attributes.
    Set ``stored`` if the dimensions are materialized: the product dimension is then sized and broadcast if it fits.
    """
    product_key = ["product_id", "category", "standard_price"]
    products = keep_first_per_key(
        dimensions["dim_product"], product_key, ["product_name"]
    ).selectExpr(
        *product_key,
        *[
            f"{name} AS dim_{name}"
            for name in ("product_name", "category", "standard_price")
        ],
    )
    if stored:
        products = broadcast_if_fits(products, measured=dimensions["dim_product"])
    joined = join_lookup(fact, products.filter("product_id IS NOT NULL"), product_key)
    joined = join_lookup(joined, dimensions["dim_date"], ["date"])
    return join_lookup(joined, dimensions["dim_city"], ["city"])
