"""Evaluate measures for any grouping and combination of slicers.

Filtering up front would give wrong results for two kinds of measure, so slicers are applied per kind. Channel
measures override the channel, whether it is a slicer or a grouping key. Time measures read outside the selected
dates: growth compares a group's dates with the corresponding dates a month earlier (a full month with the full
previous month), and year to date runs from 1 January to the group's last date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.functions.dates import calendar_columns, week_columns
from tillroll.functions.money import growth_pct
from tillroll.operators.calendar import get_date_range, explode_date_range
from tillroll.operators.joins import join_lookup
from tillroll.operators.reshape import create_values_table
from tillroll.plans.dashboard import measures
from tillroll.plans.dashboard.measures import (
    ATTRIBUTES,
    DATE_ATTRIBUTES,
    aggregate_to_grain,
    revenue,
)
from tillroll.plans.dashboard.slicers import Slicers, validate_slicers, apply_slicers
from tillroll.schema import OFFLINE, ONLINE
from tillroll.session import checkpoint

SUM_BASED_MEASURES = {
    "revenue": revenue,
    "total_orders": measures.total_orders,
    "avg_order_value": measures.avg_order_value,
    "avg_discount": measures.avg_discount,
}
DISTINCT_MEASURES = {
    "total_customers": "customer_id",
    "distinct_transactions": "transaction_id",
    "distinct_products": "product_name",
}
CHANNEL_MEASURES = ("revenue_online", "revenue_offline", "online_pct")
TIME_MEASURES = ("previous_revenue", "growth_pct", "ytd_revenue")
TOP_VALUE_MEASURES = {"top_city": "city", "top_product": "product_name"}
MEASURES = (
    *SUM_BASED_MEASURES,
    *DISTINCT_MEASURES,
    *CHANNEL_MEASURES,
    *TIME_MEASURES,
    *TOP_VALUE_MEASURES,
)


def evaluate_measures(
    model: DataFrame,
    wanted: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    show_empty_months: bool = False,
) -> DataFrame:
    """Compute the ``wanted`` measures, with one row per ``by`` group that has sales matching the slicers.

    For faster queries, pass a materialized ``aggregate_to_grain(model, *ATTRIBUTES)`` as the model; it supports
    every measure except distinct customers and transactions. Ties for top city or product are broken by name.

    ``show_empty_months`` returns a row for every selected period and requires grouping by date attributes only.
    """
    slicers = slicers or {}
    _validate_request(wanted, by, slicers, show_empty_months)
    validate_slicers(model, slicers)
    distinct_measures = {
        name: column for name, column in DISTINCT_MEASURES.items() if name in wanted
    }
    top_measures = {
        name: column for name, column in TOP_VALUE_MEASURES.items() if name in wanted
    }

    # Scan the sales once and reuse the aggregates for every measure. Use a monthly grain unless days are needed.
    date_unit = "DAY" if {*by, *slicers} & set(measures.DAY_ATTRIBUTES) else "MONTH"
    grain = [
        "date",
        *measures.MONTH_ATTRIBUTES,
        "channel",
        *by,
        *slicers,
        *distinct_measures.values(),
        *top_measures.values(),
    ]
    prefiltered = apply_slicers(
        model,
        _get_common_slicers(slicers, looks_back=bool(set(wanted) & set(TIME_MEASURES))),
    )
    period_sales = (
        prefiltered
        if date_unit == "DAY"
        else prefiltered.withColumn("date", F.trunc("date", "month"))
    )
    aggregates = checkpoint(aggregate_to_grain(period_sales, *grain))
    filtered = apply_slicers(aggregates, slicers)

    result = filtered.groupBy(*by).agg(
        *[measure().alias(name) for name, measure in SUM_BASED_MEASURES.items()],
        *[
            measures.count_distinct_values(column).alias(name)
            for name, column in distinct_measures.items()
        ],
    )
    if show_empty_months:
        periods = (
            _get_selected_dates(aggregates, slicers, date_unit).select(*by).distinct()
        )
        result = join_lookup(periods, result, by).fillna(
            0, ["total_orders", *distinct_measures]
        )
    if set(wanted) & set(CHANNEL_MEASURES):
        result = _with_channel_measures(result, aggregates, by, slicers)
    if set(wanted) & set(TIME_MEASURES):
        result = _with_time_measures(result, aggregates, by, slicers, date_unit)
    for name, column in top_measures.items():
        top_value = F.expr(f"min_by({column}, struct(-revenue, {column})) AS {name}")
        result = join_lookup(
            result,
            aggregate_to_grain(filtered, *by, column).groupBy(*by).agg(top_value),
            by,
        )
    return result.select(*by, *wanted)


def _validate_request(
    wanted: Sequence[str], by: Sequence[str], slicers: Slicers, show_empty_months: bool
) -> None:
    if unknown := [name for name in wanted if name not in MEASURES]:
        raise InputError(
            f"Unknown measure {', '.join(unknown)}; choose from {', '.join(MEASURES)}"
        )
    if unknown := [name for name in (*by, *slicers) if name not in ATTRIBUTES]:
        raise InputError(
            f"Unknown attribute {', '.join(unknown)}; choose from {', '.join(ATTRIBUTES)}"
        )
    if show_empty_months and not set(by) <= set(DATE_ATTRIBUTES):
        raise InputError(
            f"Empty months can be shown only when grouping by {', '.join(DATE_ATTRIBUTES)}"
        )


def _get_common_slicers(slicers: Slicers, looks_back: bool) -> Slicers:
    """Return the slicers that apply to every measure. Time measures look back at most into the previous year."""
    common_slicers = {
        name: values
        for name, values in slicers.items()
        if name not in (*DATE_ATTRIBUTES, "channel")
    }
    if "year" in slicers:
        common_slicers["year"] = [
            *slicers["year"],
            *[year - 1 for year in slicers["year"] if looks_back and year is not None],
        ]
    return common_slicers


def _get_selected_dates(
    aggregates: DataFrame, slicers: Slicers, date_unit: str
) -> DataFrame:
    """Return the days or months matching the date slicers, within the selected years or else the data's date range."""
    if years := {year for year in slicers.get("year", ()) if year is not None}:
        date_ranges = create_values_table(
            aggregates.sparkSession, "year", sorted(years)
        ).selectExpr(
            "make_date(year, 1, 1) AS first_date",
            "make_date(year, 12, 31) AS last_date",
        )
    else:
        date_ranges = get_date_range(aggregates)
    calendar = explode_date_range(date_ranges, date_unit).withColumns(
        {**calendar_columns("date"), **week_columns("date")}
    )
    return apply_slicers(
        calendar,
        {name: values for name, values in slicers.items() if name in DATE_ATTRIBUTES},
    )


def _with_channel_measures(
    result: DataFrame, aggregates: DataFrame, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    join_keys = [name for name in by if name != "channel"]
    channel_totals = (
        apply_slicers(aggregates, slicers, ignore=["channel"])
        .groupBy(*join_keys)
        .agg(
            *[
                measures.channel_revenue(channel).alias(f"revenue_{channel}")
                for channel in (ONLINE, OFFLINE)
            ]
        )
    )
    return join_lookup(result, channel_totals, join_keys).withColumn(
        "online_pct", measures.online_pct()
    )


def _with_time_measures(
    result: DataFrame,
    aggregates: DataFrame,
    by: Sequence[str],
    slicers: Slicers,
    date_unit: str,
) -> DataFrame:
    date_keys = [name for name in by if name in DATE_ATTRIBUTES]
    non_date_keys = [name for name in by if name not in DATE_ATTRIBUTES]
    selected_dates = _get_selected_dates(aggregates, slicers, date_unit)

    # Map each period to its previous-month and YTD dates. A date fans out to at most a year's worth of periods.
    month_ago = "add_months(date, -1)"
    previous_month_range = f"sequence({month_ago}, IF(date = last_day(date), last_day({month_ago}), {month_ago}))"
    comparable_dates = selected_dates.filter(f"day(date) = day({month_ago})")
    previous_month_dates = comparable_dates.selectExpr(
        *date_keys, f"explode({previous_month_range}) AS sold_on", "false AS is_ytd"
    )
    ytd_range = f"sequence(trunc(last, 'year'), last, INTERVAL 1 {date_unit})"
    period_ends = selected_dates.groupBy(*date_keys).agg(F.max("date").alias("last"))
    ytd_dates = period_ends.selectExpr(
        *date_keys, f"explode({ytd_range}) AS sold_on", "true AS is_ytd"
    )
    sales_history = apply_slicers(
        aggregates, slicers, ignore=DATE_ATTRIBUTES
    ).withColumnRenamed("date", "sold_on")
    time_totals = (
        aggregate_to_grain(sales_history, *non_date_keys, "sold_on")
        .join(previous_month_dates.unionByName(ytd_dates), "sold_on")
        .groupBy(*by)
        .agg(
            revenue(~F.col("is_ytd")).alias("previous_revenue"),
            revenue(F.col("is_ytd")).alias("ytd_revenue"),
        )
    )
    return join_lookup(result, time_totals, by).withColumn(
        "growth_pct", growth_pct("revenue", "previous_revenue")
    )
