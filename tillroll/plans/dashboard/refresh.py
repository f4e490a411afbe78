"""Materialize the tables for the four dashboard pages."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.dashboard import visuals
from tillroll.plans.dashboard.measures import (
    MONTH_ATTRIBUTES,
    PARTIAL_AGGREGATES,
    aggregate_to_grain,
    build_model_from_star,
)
from tillroll.plans.dashboard.slicers import ALL_FLAGS
from tillroll.plans.star.storage import FACT
from tillroll.plans.star.tables import join_star
from tillroll.session import run_concurrently, stage
from tillroll.sources.publish import publish_table, summarize_tables

VISUALS = {
    "overview_cards": visuals.overview_cards,
    "channel_share": visuals.channel_share,
    "revenue_by_month_name": visuals.revenue_by_month_name,
    "top_ten_products": visuals.top_products,
    "product_performance": visuals.product_performance,
    "revenue_by_standard_category": visuals.revenue_by_standard_category,
    "city_summary": visuals.city_summary,
    "top_city_by_revenue": visuals.top_city_by_revenue,
    "category_monthly_trend": visuals.category_monthly_trend,
    "category_city_matrix": visuals.category_city_matrix,
}

# Sales are pre-aggregated once per grain. Only the cards, which count distinct customers, read row-level sales.
GRAINS = {
    "months": (*MONTH_ATTRIBUTES, "city", "category", "channel"),
    "products": ("year", "city", "category", "channel", "product_name"),
}
GRAIN_BY_VISUAL = {
    **dict.fromkeys(VISUALS.keys() - {"overview_cards"}, "months"),
    **dict.fromkeys(
        ("top_ten_products", "product_performance", "city_summary"), "products"
    ),
}


def write_visuals(
    star_tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Join the published fact table to its dimensions once, pre-aggregate it and publish one table per visual."""
    required_columns = dict.fromkeys(
        name
        for names in (*GRAINS.values(), ["customer_id"], PARTIAL_AGGREGATES)
        for name in names
    )
    model = stage(
        build_model_from_star(
            join_star(star_tables[FACT], star_tables, stored=True)
        ).select(*required_columns)
    )
    spark = model.sparkSession
    aggregates = run_concurrently(
        spark,
        {
            name: partial(stage, aggregate_to_grain(model, *grain))
            for name, grain in GRAINS.items()
        },
    )

    def publish_visual(name: str) -> DataFrame:
        return publish_table(
            VISUALS[name](
                aggregates[GRAIN_BY_VISUAL[name]] if name in GRAIN_BY_VISUAL else model
            ),
            f"{output_dir}/{name}",
        )

    return run_concurrently(
        spark, {name: partial(publish_visual, name) for name in VISUALS}
    )


def summarize_visuals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and unfiltered revenue, which equals the fact total except for top-N visuals."""
    revenue_exprs = {}
    for name, table in tables.items():
        is_unfiltered = " AND ".join(
            flag for flag in ALL_FLAGS.values() if flag in table.columns
        )
        revenue_exprs[name] = F.expr(f"IF({is_unfiltered}, revenue, NULL)")
    return summarize_tables(tables, revenue_exprs).toDF(
        "visual", "row_count", "unsliced_revenue"
    )
