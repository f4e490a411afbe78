"""Approximate aggregations over raw feeds. Each runs in a single scan and shuffles small sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.sales.cleaning import keep_positive

_DISTINCT_COUNT_COLUMNS = {
    "transactions": "transaction_id",
    "customers": "customer_id",
    "products": "product_id",
}


def estimate_distinct_counts(feeds: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct transactions, customers and products per city and overall (0.8% standard error by default).

    Overall counts merge the per-city HyperLogLog sketches. IDs are hashed first because sketches skip empty strings.
    """
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), precision_bits
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    city_sketches = feeds.groupBy("city").agg(
        F.count("*").alias("row_count"), *sketches
    )
    merged = city_sketches.rollup("city").agg(
        (F.grouping("city") == 1).alias("all_cities"),
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )
    return merged.select("all_cities", "city", "row_count", *_DISTINCT_COUNT_COLUMNS)


def estimate_price_quartiles(feeds: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the quartiles of each product's positive prices.

    Each quartile is an observed price with a relative rank error of at most 1/accuracy.
    """
    prices = keep_positive(feeds.filter("product_id IS NOT NULL"), "price")
    quartiles = prices.groupBy("product_id").agg(
        F.count("*").alias("price_count"),
        F.approx_percentile("price", [0.25, 0.5, 0.75], accuracy).alias("at"),
    )
    return quartiles.selectExpr(
        "product_id",
        "price_count",
        "at[0] AS lower_quartile",
        "at[1] AS median_price",
        "at[2] AS upper_quartile",
    )


def find_frequent_products(feeds: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find products that appear in at least ``min_support`` of the rows with a product ID and a positive quantity.

    A frequent-items sketch with n counters has an error of at most 3.5/n of the row count. The sketch is sized
    for an error of ``min_support / 10`` and the threshold is lowered by the same amount, so false positives are
    possible, but none below ``0.8 * min_support``.
    """
    max_error = min_support / 10
    threshold = min_support - max_error
    sales = keep_positive(feeds.filter("product_id IS NOT NULL"))
    top_k = sales.selectExpr(
        "count(*) AS total_rows",
        f"approx_top_k(product_id, {math.ceil(1 / (threshold - max_error))}, {math.ceil(3.5 / max_error)}) AS leaders",
    )
    candidates = top_k.selectExpr(
        "inline(leaders) AS (product_id, estimated_rows)", "total_rows"
    )
    return candidates.filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
