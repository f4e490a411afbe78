"""Time-series measures: month-over-month growth and year-to-date revenue.

A series covers one category or all sales. Window partitions hold one row per period, regardless of sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_AMOUNT, growth_pct
from tillroll.operators.calendar import get_date_range, explode_date_range
from tillroll.operators.joins import join_lookup
from tillroll.plans.dashboard.measures import revenue
from tillroll.plans.dashboard.slicers import (
    aggregate_by_selection,
    get_selection_columns,
)
from tillroll.session import checkpoint

SERIES_KEY = get_selection_columns(["category"])


def daily_revenue(model: DataFrame) -> DataFrame:
    """Sum revenue per category and date with sales. The result is checkpointed because it is read several times."""
    return checkpoint(
        model.groupBy("category", "date").agg(revenue().alias("revenue"))
    ).filter("date IS NOT NULL")


def mom_revenue_growth(model: DataFrame) -> DataFrame:
    """Return each series' monthly revenue and its percentage change from the previous calendar month.

    Growth is -100 for an empty month that follows a month with sales, and 0 for the month after an empty one.
    """
    monthly_totals = _fill_missing_periods(
        daily_revenue(model).withColumn("date", F.trunc("date", "month")), "MONTH"
    )
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy(*SERIES_KEY).orderBy("date")
    )
    return monthly_totals.withColumn("previous_revenue", previous_revenue).select(
        *SERIES_KEY,
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        "revenue",
        "previous_revenue",
        growth_pct("revenue", "previous_revenue").alias("growth_pct"),
    )


def ytd_revenue(model: DataFrame) -> DataFrame:
    """Return each series' daily revenue and its running total since 1 January."""
    daily_totals = _fill_missing_periods(daily_revenue(model), "DAY")
    ytd_window = (
        Window.partitionBy(*SERIES_KEY, F.year("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn(
        "ytd_revenue", F.sum("revenue").over(ytd_window).cast(TOTAL_AMOUNT)
    )


def _fill_missing_periods(totals: DataFrame, date_unit: str) -> DataFrame:
    """Return one row per series and period over the full sales date range, with null revenue for empty periods."""
    series_revenue = aggregate_by_selection(
        totals, ["category"], ["date"], revenue=revenue()
    )
    date_spine = explode_date_range(
        join_lookup(
            series_revenue.select(*SERIES_KEY).distinct(), get_date_range(totals), []
        ),
        date_unit,
    )
    padded = series_revenue.unionByName(date_spine, allowMissingColumns=True)
    return padded.groupBy(*SERIES_KEY, "date").agg(revenue().alias("revenue"))
