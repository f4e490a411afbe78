"""Data quality checks for the product prices and categories recorded in sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.operators.joins import join_lookup
from tillroll.operators.median import exact_medians
from tillroll.session import checkpoint


def find_price_outliers(
    cleaned: DataFrame, factor: float = 3.0, min_prices: int = 5
) -> DataFrame:
    """Return prices that are negative or more than ``factor`` times above or below the product's exact median.

    The median check only applies to products with at least ``min_prices`` positive prices.
    """
    prices = cleaned.filter("product_id IS NOT NULL AND price <> 0")
    prices = checkpoint(prices.select("data_source", "row_id", "product_id", "price"))
    medians = exact_medians(
        prices.filter("price > 0"),
        ["price"],
        ["product_id"],
        F.count("*").alias("prices"),
    )

    price = F.col("price")
    median = F.col("median_price")
    has_enough_prices = F.col("prices") >= min_prices
    flag = (
        F.when(price < 0, "negative")
        .when(has_enough_prices & (price > factor * median), "high")
        .when(has_enough_prices & (factor * price < median), "low")
    )
    flagged = join_lookup(prices, medians, ["product_id"]).withColumn("flag", flag)
    return flagged.filter("flag IS NOT NULL").drop("prices")


def category_disagreements(sales: DataFrame) -> DataFrame:
    """Summarise sales whose category differs from the product master's.

    These mismatches explain why the KPI report and the dashboard differ.
    """
    return (
        sales.filter("category IS DISTINCT FROM category_standard")
        .groupBy("category", "category_standard")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("product_id").alias("product_count"),
            total("revenue").alias("revenue"),
        )
    )
