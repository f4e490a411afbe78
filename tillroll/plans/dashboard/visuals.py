"""The table behind each visual, for every combination of slicer selections on its page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.reshape import unpivot_values
from tillroll.operators.screen import flag_possible_duplicates
from tillroll.plans.dashboard import measures
from tillroll.plans.dashboard.measures import aggregate_to_grain, revenue, total_orders
from tillroll.plans.dashboard.slicers import (
    aggregate_by_selection,
    get_selection_columns,
)
from tillroll.schema import OFFLINE, ONLINE
from tillroll.session import checkpoint

OVERVIEW_SLICERS = REGION_SLICERS = ("year", "category")
PRODUCT_SLICERS = ("city", "channel")
TREND_SLICERS = ("year", "quarter")

# Maps each slicer of the single-page flat fact dashboard to its column in the model.
FLAT_SLICERS = {
    "transaction_year": "year",
    "transaction_month_name": "month_name",
    "city": "city",
    "category_standard": "category",
    "payment_method": "payment_method",
}

# The wide matrix's column header for sales with a null city, and the spreadsheet column limit.
NO_CITY = "(no city)"
MAX_COLUMNS = 16_384

SINGLE_SELECTION_COLUMNS = ("slicer", "slicer_value")


def overview_cards(model: DataFrame) -> DataFrame:
    """Return revenue, order count, average order value and distinct customer count."""
    return aggregate_by_selection(
        aggregate_to_grain(model, *OVERVIEW_SLICERS, "customer_id"),
        OVERVIEW_SLICERS,
        (),
        revenue=revenue(),
        total_orders=total_orders(),
        avg_order_value=measures.avg_order_value(),
        total_customers=measures.count_distinct_values("customer_id"),
    )


def revenue_by_month_name(model: DataFrame) -> DataFrame:
    """Return revenue by month of the year. With no year selected, each month is summed across years."""
    return _build_visual(model, OVERVIEW_SLICERS, ("month", "month_name"))


def channel_split(model: DataFrame) -> DataFrame:
    """Return revenue by channel."""
    return _build_visual(model, OVERVIEW_SLICERS, ("channel",))


def channel_share(model: DataFrame) -> DataFrame:
    """Return online and offline revenue and the online share, applying the city slicer but not the channel slicer."""
    by_channel = checkpoint(
        aggregate_to_grain(model, *PRODUCT_SLICERS).select(*PRODUCT_SLICERS, "revenue")
    )
    selection_totals = aggregate_by_selection(
        by_channel, PRODUCT_SLICERS, (), revenue=revenue()
    )
    channel_totals = aggregate_by_selection(
        by_channel,
        ("city",),
        (),
        revenue_online=measures.channel_revenue(ONLINE),
        revenue_offline=measures.channel_revenue(OFFLINE),
    )
    return join_lookup(
        selection_totals, channel_totals, get_selection_columns(["city"])
    ).withColumn("online_pct", measures.online_pct())


def top_products(model: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by revenue, breaking ties by name."""
    selection_columns = get_selection_columns(PRODUCT_SLICERS)
    products = _build_visual(model, PRODUCT_SLICERS, ("product_name",))
    ranked = top_n_per_group(
        products, selection_columns, [F.desc("revenue"), "product_name"], places
    )
    return ranked.select(*selection_columns, "sort_order", "product_name", "revenue")


def product_performance(model: DataFrame) -> DataFrame:
    """Return revenue, order count and mean discount per product."""
    return _build_visual(
        model,
        PRODUCT_SLICERS,
        ("product_name",),
        total_orders=total_orders(),
        avg_discount=measures.avg_discount(),
    )


def revenue_by_standard_category(model: DataFrame) -> DataFrame:
    """Return revenue by the product master's category, which is null for unknown products."""
    return _build_visual(model, PRODUCT_SLICERS, ("category",))


def city_summary(model: DataFrame) -> DataFrame:
    """Return each city's revenue, order count and top product by revenue, breaking ties by name."""
    products = _build_visual(
        model, REGION_SLICERS, ("city", "product_name"), orders=total_orders()
    )
    return products.groupBy(*get_selection_columns(REGION_SLICERS), "city").agg(
        revenue().alias("revenue"),
        total_orders().alias("total_orders"),
        F.expr("min_by(product_name, struct(-revenue, product_name)) AS top_product"),
    )


def top_city_by_revenue(model: DataFrame) -> DataFrame:
    """Return the city with the highest revenue, including ties."""
    cities = _build_visual(model, REGION_SLICERS, ("city",))
    ranked = top_n_per_group(
        cities,
        get_selection_columns(REGION_SLICERS),
        [F.desc("revenue")],
        1,
        keep_ties=True,
    )
    return ranked.drop("sort_order")


def category_monthly_trend(model: DataFrame) -> DataFrame:
    """Return revenue by category and month of the year."""
    return _build_visual(model, TREND_SLICERS, ("category", "month", "month_name"))


def category_city_matrix(model: DataFrame) -> DataFrame:
    """Return revenue by category and city in long format, with row, column and grand totals."""
    return _build_visual(model, (*TREND_SLICERS, "category", "city"), ())


def category_city_wide(
    model: DataFrame, cities: Sequence[str | None] | None = None
) -> DataFrame:
    """Pivot the matrix for display, with one row per category and one revenue column per city.

    Unless ``cities`` is given, every city gets a column, including the null city, in descending order of revenue.
    Spark column names are case-insensitive, so a name that collides with an earlier one gets its position appended.
    """
    matrix = aggregate_to_grain(model, "category", "city").select(
        "category", "city", "revenue"
    )
    if cities is None:
        matrix = checkpoint(matrix)
        ranked = (
            matrix.groupBy("city")
            .agg(revenue().alias("revenue"))
            .orderBy(F.desc("revenue"), "city")
        )
        cities = [row.city for row in ranked.take(MAX_COLUMNS)]
        if len(cities) == MAX_COLUMNS:
            raise InputError(
                "There are too many cities for one sheet; category_city_matrix has a row for each cell"
            )

    cities = list(dict.fromkeys(cities))
    column_names = []
    used_names = {"category"}
    for position, city in enumerate(cities, start=1):
        name = NO_CITY if city is None else city
        while not name or name.lower() in used_names:
            name = f"{name} ({position})"
        column_names.append(name)
        used_names.add(name.lower())
    return (
        matrix.groupBy("category")
        .pivot("city", cities)
        .agg(revenue())
        .toDF("category", *column_names)
    )


def revenue_date_rollup(model: DataFrame) -> DataFrame:
    """Roll up revenue to each level of the date hierarchy: grand total, year, quarter and month."""
    hierarchy = ("year", "quarter", "month")
    level = F.expr(
        "array('month', 'quarter', 'year', 'total')[bit_count(grouping_id())] AS level"
    )
    rolled_up = (
        aggregate_to_grain(model, *hierarchy)
        .rollup(*hierarchy)
        .agg(level, revenue().alias("revenue"))
    )
    return rolled_up.select("level", *hierarchy, "revenue")


def explode_single_selections() -> Column:
    """Return a generator expression that emits each row once unfiltered and once per flat dashboard slicer."""
    values = {
        "none": F.lit(None),
        **{slicer: F.col(name) for slicer, name in FLAT_SLICERS.items()},
    }
    return unpivot_values(
        {slicer: value.cast("string") for slicer, value in values.items()},
        *SINGLE_SELECTION_COLUMNS,
    )


def distinct_count_cards(model: DataFrame) -> DataFrame:
    """Return revenue and distinct transaction and product counts, unfiltered and per single-slicer selection."""
    return flat_cards(
        checkpoint(
            model.select(
                *FLAT_SLICERS.values(), "product_name", "transaction_id", "revenue"
            )
        )
    )


def flat_product_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per single-slicer selection and product name, pre-aggregating so only the totals are exploded."""
    totals = sales.groupBy(*FLAT_SLICERS.values(), "product_name").agg(
        revenue().alias("revenue")
    )
    exploded = totals.select(explode_single_selections(), "product_name", "revenue")
    return exploded.groupBy(*SINGLE_SELECTION_COLUMNS, "product_name").agg(
        revenue().alias("revenue")
    )


def flat_cards(sales: DataFrame, product_revenue: DataFrame | None = None) -> DataFrame:
    """Compute ``distinct_count_cards`` from a materialized model, reusing its ``flat_product_revenue`` if provided."""
    product_revenue = (
        flat_product_revenue(sales) if product_revenue is None else product_revenue
    )
    totals = product_revenue.groupBy(*SINGLE_SELECTION_COLUMNS).agg(
        revenue().alias("revenue"), F.count("*").alias("distinct_products")
    )
    cards = join_lookup(
        totals, _count_distinct_transactions(sales), SINGLE_SELECTION_COLUMNS
    )
    return cards.select(
        *SINGLE_SELECTION_COLUMNS,
        "revenue",
        "distinct_transactions",
        "distinct_products",
    )


def _count_distinct_transactions(sales: DataFrame) -> DataFrame:
    """Return the exact distinct count per single-slicer selection, deduplicating only the ids that may repeat."""
    flagged = flag_possible_duplicates(sales, ["transaction_id"])
    unique_counts = (
        flagged.filter("NOT may_repeat")
        .groupBy(*FLAT_SLICERS.values())
        .count()
        .select(explode_single_selections(), "count")
    )
    deduplicated_counts = (
        flagged.filter("may_repeat")
        .select(explode_single_selections(), "transaction_id")
        .groupBy(*SINGLE_SELECTION_COLUMNS)
        .agg(measures.count_distinct_values("transaction_id").alias("count"))
    )
    return (
        unique_counts.union(deduplicated_counts)
        .groupBy(*SINGLE_SELECTION_COLUMNS)
        .agg(F.sum("count").alias("distinct_transactions"))
    )


def _build_visual(
    model: DataFrame,
    slicers: Sequence[str],
    group_by: Sequence[str],
    **extra_measures: Column,
) -> DataFrame:
    return aggregate_by_selection(
        aggregate_to_grain(model, *slicers, *group_by),
        slicers,
        group_by,
        revenue=revenue(),
        **extra_measures,
    )
