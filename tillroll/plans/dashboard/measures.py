"""The dashboard's sales data model and its measures.

Each sale carries the additive ``PARTIAL_AGGREGATES``. Measures built from them give the same result on individual
sales as on the output of ``aggregate_to_grain``, so large tables are pre-aggregated once before any fan-out.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import week_columns
from tillroll.functions.money import TOTAL_AMOUNT, mean_rate, rate_mean_components
from tillroll.functions.numbers import safe_divide

MONTH_ATTRIBUTES = ("year", "quarter", "month", "month_name")
DAY_ATTRIBUTES = ("date", "week_of_year", "day_name", "is_weekend")
DATE_ATTRIBUTES = (*MONTH_ATTRIBUTES, *DAY_ATTRIBUTES)
ATTRIBUTES = (
    *DATE_ATTRIBUTES,
    "city",
    "category",
    "channel",
    "payment_method",
    "product_name",
)
_DISCOUNT_AGGREGATES = ("discount_sum", "discount_outsized", "discount_count")
PARTIAL_AGGREGATES = ("revenue", "orders", *_DISCOUNT_AGGREGATES)

# Column mappings: star schema fact to dashboard model, and flat fact to star schema fact.
_FACT_RENAMES = {f"transaction_{name}": name for name in MONTH_ATTRIBUTES}
_FLAT_RENAMES = {
    "transaction_date_parsed": "date",
    "category_standard": "category",
    "purchase_location": "channel",
}


@cache
def _model_columns() -> tuple[Column, ...]:
    week_exprs = week_columns("date")
    return (
        *[
            week_exprs[name].alias(name) if name in week_exprs else F.col(name)
            for name in ATTRIBUTES
        ],
        F.col("transaction_id"),
        F.col("customer_id"),
        F.expr("coalesce(revenue, 0) AS revenue"),
        F.expr("int(transaction_id IS NOT NULL) AS orders"),
        *[
            component.alias(name)
            for name, component in zip(
                _DISCOUNT_AGGREGATES, rate_mean_components("discount")
            )
        ],
    )


def build_model_from_star(joined_fact: DataFrame) -> DataFrame:
    """Build the model from a fact table already joined to its dimensions."""
    return joined_fact.select(*_model_columns())


def build_model_from_fact(fact: DataFrame) -> DataFrame:
    """Build the model from the star schema's fact table alone. ``year`` maps to the table's partition column."""
    return build_model_from_star(fact.withColumnsRenamed(_FACT_RENAMES))


def build_model_from_sales(sales: DataFrame) -> DataFrame:
    """Build the model from a flat fact table."""
    return build_model_from_star(
        sales.drop("category").withColumnsRenamed(_FACT_RENAMES | _FLAT_RENAMES)
    )


def aggregate_to_grain(model: DataFrame, *grain: str) -> DataFrame:
    """Sum the partial aggregates, grouped by ``grain``. Spark prunes the sums that no measure uses."""
    return model.groupBy(*dict.fromkeys(grain)).agg(
        *[F.expr(f"sum({column}) AS {column}") for column in PARTIAL_AGGREGATES]
    )


def revenue(where: Column | None = None) -> Column:
    """Sum revenue, optionally over only the rows matching ``where``; null if there are no sales."""
    return F.sum("revenue" if where is None else F.when(where, F.col("revenue"))).cast(
        TOTAL_AMOUNT
    )


def channel_revenue(channel: str) -> Column:
    """Sum revenue for one channel. Evaluate it before applying the channel slicer, which it overrides."""
    return revenue(F.col("channel") == channel)


def total_orders() -> Column:
    """Count sales with a non-null transaction id; each line item of a transaction counts separately."""
    return F.coalesce(F.sum("orders"), F.lit(0))


def avg_order_value() -> Column:
    """Return revenue per order; null if there are no orders."""
    return safe_divide(revenue(), total_orders())


def avg_discount() -> Column:
    """Return the unweighted mean discount rate, ignoring nulls."""
    return mean_rate(*map(F.sum, _DISCOUNT_AGGREGATES))


def count_distinct_values(column: str) -> Column:
    """Return the exact distinct count, including null. Pre-aggregated input must have ``column`` in its grain."""
    return F.count_distinct(F.struct(column))


def online_pct(
    online_column: str = "revenue_online", total_column: str = "revenue"
) -> Column:
    """Return online revenue as a percentage of selected revenue, from the two measure columns; 0 if either is null."""
    return safe_divide(online_column, total_column, 0.0) * 100
