"""Per-customer purchase metrics, computed in a single pass over the sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total


def summarize_purchases(sales: DataFrame) -> DataFrame:
    """Summarize each customer's sales, orders, revenue, date range, active days, longest gap and top category.

    Sales are pre-aggregated by customer and order, date or category. This spreads the skewed walk-in account
    across all tasks, and bounds the only collected list, a customer's dates, by the number of calendar days.
    """
    dimensions = ("transaction_id", "date", "category_standard")
    pre_aggregated = (
        sales.filter("customer_id IS NOT NULL")
        .withColumnRenamed("transaction_date_parsed", "date")
        .groupingSets(
            [["customer_id", dimension] for dimension in dimensions],
            "customer_id",
            *dimensions
        )
        .agg(
            F.count("*").alias("sale_count"),
            total("revenue").alias("revenue"),
            (F.grouping("date") == 0).alias("is_day"),
        )
    )
    customers = pre_aggregated.groupBy("customer_id").agg(
        F.expr("sum(sale_count) FILTER (WHERE is_day) AS sale_count"),
        F.count("transaction_id").alias("distinct_orders"),
        total("revenue", where=F.col("is_day")).alias("revenue"),
        F.sort_array(F.collect_list("date")).alias("days"),
        F.expr(
            "min_by(category_standard, struct(-revenue, category_standard))"
            " FILTER (WHERE category_standard IS NOT NULL) AS top_category"
        ),
    )
    return customers.selectExpr(
        "customer_id",
        "sale_count",
        "distinct_orders",
        "revenue",
        "array_min(days) AS first_date",
        "array_max(days) AS last_date",
        "bigint(size(days)) AS active_days",
        "array_max(transform(days, (day, place) -> datediff(day, get(days, place - 1)))) AS longest_gap_days",
        "top_category",
    )
