"""KPI tables built from a flat fact table. Each excludes sales whose grouping key, such as city or date, is null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import mean_rate, rate_mean_components, total
from tillroll.functions.numbers import divide_to_hundredths
from tillroll.operators.ordering import number_rows
from tillroll.schema import SUCCESSFUL

MONTH_COLUMNS = ("transaction_year", "transaction_month", "transaction_month_name")


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return the sale count, total revenue and revenue from successful payments."""
    return sales.agg(
        F.count("*").alias("sale_count"),
        total("revenue").alias("total_revenue"),
        total("revenue", where=F.col("payment_status") == SUCCESSFUL).alias(
            "successful_revenue"
        ),
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Return revenue by the category recorded on the transaction, highest first."""
    return _rank_by_revenue(sales, "category", "category")


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """Return revenue by raw city value, highest first."""
    return _rank_by_revenue(sales, "city", "city")


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Return revenue by canonical product name, highest first."""
    return _rank_by_revenue(sales, "product_name", "product")


def revenue_by_payment_method(sales: DataFrame) -> DataFrame:
    """Return revenue by payment method, highest first."""
    return _rank_by_revenue(sales, "payment_method", "payment_method")


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Return revenue by channel, sorted by channel name."""
    totals = _aggregate_by_key(
        sales, ["purchase_location"], total("revenue").alias("revenue")
    )
    return number_rows(
        totals.withColumnRenamed("purchase_location", "channel"), ["channel"]
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return revenue for each calendar month with a sale, oldest first."""
    return number_rows(
        _aggregate_by_key(sales, MONTH_COLUMNS, total("revenue").alias("revenue")),
        MONTH_COLUMNS[:2],
    )


def avg_discount_by_category(sales: DataFrame) -> DataFrame:
    """Return the unweighted mean discount per category, as a rate and a percentage, ignoring null discounts.

    The percentage is null if it has more than 16 digits before the decimal point.
    """
    component_names = ("exact", "outsized", "discounts")
    sums = _aggregate_by_key(
        sales,
        ["category"],
        *[
            F.sum(component).alias(name)
            for name, component in zip(
                component_names, rate_mean_components("discount")
            )
        ]
    )
    exact_pct = divide_to_hundredths(F.coalesce("exact", F.lit(0)) * 100, "discounts")
    rounded_pct = F.bround(mean_rate(*component_names) * 100, 2).try_cast(
        "decimal(18,2)"
    )
    percent = F.when(F.col("outsized") != 0, rounded_pct).otherwise(exact_pct)
    means = sums.select(
        "category",
        mean_rate(*component_names).alias("avg_discount"),
        percent.alias("avg_discount_pct"),
    )
    return number_rows(means, ["category"])


def orders_by_city(sales: DataFrame) -> DataFrame:
    """Count the sales with a non-null transaction id per city, highest first."""
    totals = _aggregate_by_key(
        sales, ["city"], F.count("transaction_id").alias("total_orders")
    )
    return rank_by_measure(totals, "total_orders", "city")


def rank_by_measure(totals: DataFrame, measure: str, label: str) -> DataFrame:
    """Sort by the measure descending, breaking ties by label, and number the rows as ``sort_order``."""
    return number_rows(totals, [F.desc(measure), label])


def _rank_by_revenue(sales: DataFrame, key: str, label: str) -> DataFrame:
    totals = _aggregate_by_key(sales, [key], total("revenue").alias("revenue"))
    return rank_by_measure(totals.withColumnRenamed(key, label), "revenue", label)


def _aggregate_by_key(
    sales: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate sales per non-null key.

    The null group is detected with a count. Spark would push a filter on the key itself down to the raw feeds,
    which would parse or standardise every value twice.
    """
    grouped = sales.groupBy(*keys).agg(*aggregates, F.count(keys[0]).alias("_keyed"))
    return grouped.filter("_keyed > 0").drop("_keyed")
