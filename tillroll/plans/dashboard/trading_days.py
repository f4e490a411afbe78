"""Sales metrics by week, day name and weekend flag, including days without sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.functions.numbers import safe_divide
from tillroll.operators.joins import join_lookup
from tillroll.operators.reshape import unpivot_values, union_tables
from tillroll.plans.dashboard.measures import aggregate_to_grain, revenue, total_orders
from tillroll.plans.dashboard.slicers import (
    aggregate_by_selection,
    get_selection_columns,
)
from tillroll.plans.dashboard.visuals import OVERVIEW_SLICERS
from tillroll.session import checkpoint

COMPARISON_ATTRIBUTES = ("week_of_year", "day_name", "is_weekend")


def trading_days(model: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return one row per ``COMPARISON_ATTRIBUTES`` value for every year and category selection with dated sales.

    ``calendar_days`` counts the ``dim_date`` days with that value in the selected years, and ``trading_days`` counts
    those with a matching sale. ``revenue_per_day`` is revenue divided by ``calendar_days``.
    """
    selection_keys = get_selection_columns(OVERVIEW_SLICERS)
    attribute_keys = ["attribute", "label"]
    unpivot_expr = unpivot_values(
        {name: F.col(name).cast("string") for name in COMPARISON_ATTRIBUTES},
        *attribute_keys
    )

    aggregates = aggregate_to_grain(
        model.filter("date IS NOT NULL"), *OVERVIEW_SLICERS, "date"
    )
    daily_sales = checkpoint(
        aggregate_by_selection(
            aggregates,
            OVERVIEW_SLICERS,
            ["date"],
            revenue=revenue(),
            orders=total_orders(),
        )
    )
    unpivoted_sales = join_lookup(
        daily_sales, dim_date.select("date", *COMPARISON_ATTRIBUTES), ["date"]
    ).select(*daily_sales.columns, unpivot_expr)

    # A year has at most 62 attribute values, so collect their counts into one array per year for the join.
    day_counts = aggregate_by_selection(
        dim_date.select("year", unpivot_expr),
        ["year"],
        attribute_keys,
        days=F.count("*"),
    )
    year_keys = get_selection_columns(["year"])
    day_counts = day_counts.groupBy(*year_keys).agg(
        F.collect_list(F.struct(*attribute_keys, "days")).alias("sizes")
    )
    calendar_days = join_lookup(
        daily_sales.select(*selection_keys).distinct(), day_counts, year_keys
    ).select(*selection_keys, F.inline("sizes"))

    grouped = union_tables([unpivoted_sales, calendar_days]).groupBy(
        *selection_keys, *attribute_keys
    )
    return grouped.agg(
        F.sum("days").alias("calendar_days"),
        F.count("date").alias("trading_days"),
        total("revenue").alias("revenue"),
        total_orders().alias("total_orders"),
    ).withColumn("revenue_per_day", safe_divide("revenue", "calendar_days"))
