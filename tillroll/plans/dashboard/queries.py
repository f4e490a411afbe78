"""Entry points that compute dashboard visuals and measures from the raw input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.dashboard import explore, refresh, trends, visuals
from tillroll.plans.dashboard.flat import build_flat_dashboard
from tillroll.plans.dashboard.forecast import forecast_revenue
from tillroll.plans.dashboard.measures import (
    build_model_from_fact,
    build_model_from_sales,
)
from tillroll.plans.dashboard.slicers import Slicers, apply_slicers
from tillroll.plans.dashboard.trading_days import trading_days
from tillroll.plans.sales.fact import load_sales
from tillroll.plans.sales.queries import reload_flat_csv
from tillroll.plans.star.queries import publish_star_schema
from tillroll.plans.star.storage import (
    FACT,
    read_or_build_star_schema,
    read_star_schema,
)
from tillroll.session import new_scratch_path
from tillroll.sources.flat_csv import read_flat_csv
from tillroll.sources.publish import publish_table


def _load_model(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Load the dashboard model from the star schema in ``star_dir`` if given, otherwise from the input tables."""
    if star_dir is None:
        return build_model_from_sales(load_sales(spark, data_dir))
    return build_model_from_fact(read_star_schema(spark, star_dir)[FACT])


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    star_dir: str | None = None,
) -> DataFrame:
    """Write the tables for the ten visuals to ``dashboard``, reading only the published star schema.

    Without ``star_dir``, the star schema is first published to ``star``. Returns each table's row count and
    unfiltered revenue for reconciliation against the fact table.
    """
    base_dir = output_dir or new_scratch_path(spark, "dashboard")
    if star_dir is None:
        star_dir = f"{base_dir}/star"
        publish_star_schema(spark, data_dir, star_dir)
    return refresh.summarize_visuals(
        refresh.write_visuals(
            read_star_schema(spark, star_dir), f"{base_dir}/dashboard"
        )
    )


def refresh_flat_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Write the flat dashboard's cards and charts to ``flat_dashboard``, reading only the exported CSV.

    Without ``csv_dir``, the flat fact table is exported first. ``slicers``, such as ``{"city": ["Pune"]}``, filters
    the sales by any combination of the dashboard's five slicers.
    """
    base_dir = output_dir or new_scratch_path(spark, "flat-dashboard")
    sales = (
        reload_flat_csv(spark, data_dir, base_dir)
        if csv_dir is None
        else read_flat_csv(spark, csv_dir)
    )
    return publish_table(
        build_flat_dashboard(build_model_from_sales(sales), slicers),
        f"{base_dir}/flat_dashboard",
    )


def trading_day_report(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Report sales by week, day name and weekend flag, including days without sales.

    Reads the star schema from ``star_dir`` if given, otherwise builds it.
    """
    star_tables = read_or_build_star_schema(spark, data_dir, star_dir)
    return trading_days(
        build_model_from_fact(star_tables[FACT]), star_tables["dim_date"]
    )


def overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, average order value and customer count for every year and category selection."""
    return visuals.overview_cards(_load_model(spark, data_dir))


def revenue_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month of the year for every year and category selection."""
    return visuals.revenue_by_month_name(_load_model(spark, data_dir))


def channel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by channel for every year and category selection."""
    return visuals.channel_split(_load_model(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online and offline revenue and the online share for every city and channel selection."""
    return visuals.channel_share(_load_model(spark, data_dir))


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for every city and channel selection."""
    return visuals.top_products(_load_model(spark, data_dir), 10)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue, orders and mean discount for every city and channel selection."""
    return visuals.product_performance(_load_model(spark, data_dir))


def revenue_by_standard_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the product master's category for every city and channel selection."""
    return visuals.revenue_by_standard_category(_load_model(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's revenue, orders and top product for every year and category selection."""
    return visuals.city_summary(_load_model(spark, data_dir))


def top_city_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top city by revenue, including ties, for every year and category selection."""
    return visuals.top_city_by_revenue(_load_model(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and month of the year for every year and quarter selection."""
    return visuals.category_monthly_trend(_load_model(spark, data_dir))


def category_city_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category-by-city matrix, with totals, for every year and quarter selection."""
    return visuals.category_city_matrix(_load_model(spark, data_dir))


def category_city_wide(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] | None = None,
    slicers: Slicers | None = None,
    star_dir: str | None = None,
) -> DataFrame:
    """Pivot revenue to one row per category and one column per city, optionally limited to ``cities``.

    ``slicers``, such as ``{"year": [2025], "quarter": ["Q1"]}``, filters the sales first.
    """
    return visuals.category_city_wide(
        apply_slicers(_load_model(spark, data_dir, star_dir), slicers or {}), cities
    )


def revenue_date_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue at every level of the year, quarter and month hierarchy."""
    return visuals.revenue_date_rollup(_load_model(spark, data_dir))


def distinct_count_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat dashboard's three cards, unfiltered and for each single slicer value."""
    return visuals.distinct_count_cards(_load_model(spark, data_dir))


def mom_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth, overall and per category."""
    return trends.mom_revenue_growth(_load_model(spark, data_dir))


def ytd_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue for every calendar day, overall and per category."""
    return trends.ytd_revenue(_load_model(spark, data_dir))


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily revenue for the 28 days after the last sale."""
    return forecast_revenue(trends.daily_revenue(_load_model(spark, data_dir)))


def sliced_monthly_measures(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    quarters: Sequence[str] = ("Q1", "Q4"),
    categories: Sequence[str] = ("Electronics", "Furniture"),
    channels: Sequence[str] = ("offline",),
    payment_methods: Sequence[str] = ("Card", "Upi"),
) -> DataFrame:
    """Compute five measures for each selected month of a year; three override the channel or date slicers."""
    slicers = {
        "year": [year],
        "quarter": quarters,
        "category": categories,
        "channel": channels,
        "payment_method": payment_methods,
    }
    measure_names = (
        "revenue",
        "total_orders",
        "revenue_online",
        "ytd_revenue",
        "growth_pct",
    )
    return explore.evaluate_measures(
        _load_model(spark, data_dir),
        measure_names,
        ["month"],
        slicers,
        show_empty_months=True,
    )


def interactive_dashboard_slicing(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = explore.MEASURES,
    by: Sequence[str] = ("year", "month", "category"),
    slicers: Slicers | None = None,
    star_dir: str | None = None,
) -> DataFrame:
    """Evaluate ``measures`` for any grouping and slicers, such as ``{"year": [2025], "channel": ["online"]}``.

    With ``star_dir``, only the published fact table is read, pruned to the year partitions the request needs.
    """
    return explore.evaluate_measures(
        _load_model(spark, data_dir, star_dir), measures, by, slicers
    )
