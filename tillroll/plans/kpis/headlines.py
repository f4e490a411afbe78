"""Headline metrics and top performers for the report cover and the star schema summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import LINE_AMOUNT, format_count, format_rupees, total
from tillroll.functions.numbers import divide_to_hundredths
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.reshape import unpivot_values

NOT_AVAILABLE = "N/A"
TOP_PRODUCTS = 5

# Maps each top-by-revenue metric in the executive summary to the column that it ranks.
TOP_REVENUE_METRICS = {
    "Top Category by Revenue": "category_standard",
    "Top City by Revenue": "city",
    "Top Product by Revenue": "product_name",
}


def cover_summary(sales: DataFrame) -> DataFrame:
    """Return revenue and the sale, product and city counts as text, with 'N/A' where the column is missing."""
    available_columns = [
        name for name in ("product_name", "city") if name in sales.columns
    ]

    def format_distinct_count(name: str):
        return (
            F.col(f"distinct_{name}").cast("string")
            if name in available_columns
            else F.lit(NOT_AVAILABLE)
        )

    metrics = {
        "Total Revenue": format_rupees("revenue"),
        "Total Transactions": format_count("sale_count"),
        "Total Products": format_distinct_count("product_name"),
        "Total Cities": format_distinct_count("city"),
    }
    return top_values_by_revenue(sales, available_columns).select(
        unpivot_values(metrics, "kpi", "value")
    )


def executive_summary(sales: DataFrame) -> DataFrame:
    """Return revenue, sale and customer counts, revenue per sale and the top category, city and product, as text."""
    revenue_per_sale = F.coalesce(
        divide_to_hundredths("revenue", "sale_count", half_even=False), F.lit(0)
    )
    metrics = {
        "Total Revenue": format_rupees("revenue"),
        "Total Transactions": format_count("sale_count"),
        "Total Unique Customers": format_count("distinct_customer_id"),
        "Avg Revenue per Transaction": format_rupees(revenue_per_sale),
        **{
            title: F.coalesce(f"top_{name}", F.lit(NOT_AVAILABLE))
            for title, name in TOP_REVENUE_METRICS.items()
        },
    }
    summary = top_values_by_revenue(
        sales, ["customer_id", *TOP_REVENUE_METRICS.values()]
    )
    return summary.select(unpivot_values(metrics, "kpi_name", "kpi_value"))


def top_values_by_revenue(sales: DataFrame, columns: list[str]) -> DataFrame:
    """Compute one row in a single pass: ``revenue``, ``sale_count``, ``distinct_<column>`` and ``top_<column>``.

    For each string column, the last two are its count of distinct non-null values and its value with the highest
    revenue, breaking ties by name.
    """
    values = {"": F.lit(None).cast("string"), **{name: F.col(name) for name in columns}}
    totals = (
        sales.select(unpivot_values(values, "column", "value"), "revenue")
        .groupBy("column", "value")
        .agg(total("revenue").alias("revenue"), F.count("*").alias("sale_count"))
    )
    aggregates = [
        total("revenue", where=F.col("column") == "").alias("revenue"),
        F.expr(
            "coalesce(sum(sale_count) FILTER (WHERE `column` = ''), 0) AS sale_count"
        ),
    ]
    for name in columns:
        filter_clause = f"FILTER (WHERE `column` = '{name}' AND value IS NOT NULL)"
        aggregates.append(F.expr(f"count(*) {filter_clause} AS distinct_{name}"))
        aggregates.append(
            F.expr(
                f"min_by(value, struct(-revenue, value)) {filter_clause} AS top_{name}"
            )
        )
    return totals.agg(*aggregates)


def highlights(sales: DataFrame) -> DataFrame:
    """Return the top five products by revenue, the top city by order count and the top month by revenue.

    Product and city ties are broken by name; for months, the earliest is chosen.
    """
    month_label = F.concat(
        "transaction_month_name", F.lit(" "), F.col("transaction_year").cast("string")
    )
    ranking_specs = {
        "top_product": (F.col("product_name"), F.lit(0), F.col("revenue")),
        "top_city_by_orders": (
            F.col("city"),
            F.lit(0),
            F.isnotnull("transaction_id").cast(LINE_AMOUNT),
        ),
        "peak_month": (
            month_label,
            F.expr("transaction_year * 12 + transaction_month"),
            F.col("revenue"),
        ),
    }
    candidates = (
        sales.select(
            unpivot_values(ranking_specs, "highlight", "label", "precedence", "amount")
        )
        .filter("label IS NOT NULL")
        .groupBy("highlight", "label", "precedence")
        .agg(total("amount").alias("amount"))
    )
    ranked = top_n_per_group(
        candidates,
        ["highlight"],
        [F.desc("amount"), "precedence", "label"],
        TOP_PRODUCTS,
    )
    top_rows = ranked.filter("highlight = 'top_product' OR sort_order = 1")
    return top_rows.select("highlight", "sort_order", "label", "amount")
