"""Build the single-page dashboard over the flat CSV, with all cards and charts in one long-format table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.operators.ordering import top_n_per_group
from tillroll.operators.reshape import unpivot_values, union_tables
from tillroll.plans.dashboard.measures import revenue
from tillroll.plans.dashboard.slicers import Slicers, apply_slicers
from tillroll.plans.dashboard.visuals import (
    FLAT_SLICERS,
    SINGLE_SELECTION_COLUMNS,
    flat_cards,
    flat_product_revenue,
    explode_single_selections,
)
from tillroll.session import checkpoint, stage

TOP_PRODUCTS = 10


def build_flat_dashboard(model: DataFrame, slicers: Slicers | None = None) -> DataFrame:
    """Return one row per selection, ``visual`` and ``label`` that has sales.

    A selection is either no slicer or a single value of one slicer. ``slicers`` pre-filters the sales by any
    combination of ``FLAT_SLICERS``; the 'none' selection then reflects that filter.
    The model is scanned only once, which matters when the source is CSV.
    """
    if unknown := [name for name in slicers or {} if name not in FLAT_SLICERS]:
        raise InputError(
            f"Unknown slicer {', '.join(unknown)}; choose from {', '.join(FLAT_SLICERS)}"
        )
    filtered = apply_slicers(
        model, {FLAT_SLICERS[name]: values for name, values in (slicers or {}).items()}
    )
    chart_columns = ("quarter", "month", "channel")
    sales = stage(
        filtered.select(
            *FLAT_SLICERS.values(),
            *chart_columns,
            "product_name",
            "transaction_id",
            "revenue",
        )
    )

    year = F.lpad(F.col("year").cast("string"), 4, "0")
    labels = {
        "category": F.col("category"),
        "city": F.col("city"),
        "channel": F.col("channel"),
        "year": year,
        "quarter": F.concat(year, F.lit("-"), "quarter"),
        "month": F.concat(
            year, F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")
        ),
    }
    product_revenue = checkpoint(flat_product_revenue(sales))
    labelled = product_revenue.withColumnRenamed("product_name", "label").withColumn(
        "visual", F.lit("top_products")
    )
    top_products = top_n_per_group(
        labelled,
        SINGLE_SELECTION_COLUMNS,
        [F.desc("revenue"), F.asc_nulls_last("label")],
        TOP_PRODUCTS,
    )
    cards = flat_cards(sales, product_revenue).withColumn("visual", F.lit("cards"))
    return union_tables(
        [
            _aggregate_chart_revenue(sales, chart_columns, labels),
            top_products.drop("sort_order"),
            cards,
        ]
    )


def _aggregate_chart_revenue(
    sales: DataFrame, grain: Sequence[str], labels: Mapping[str, Column]
) -> DataFrame:
    """Sum revenue per selection, visual and label. Sales are pre-aggregated to limit the fan-out from exploding."""
    aggregates = sales.groupBy(*FLAT_SLICERS.values(), *grain).agg(
        revenue().alias("revenue")
    )
    labelled = aggregates.select("*", unpivot_values(labels, "visual", "label")).select(
        "*", explode_single_selections()
    )
    return labelled.groupBy(*SINGLE_SELECTION_COLUMNS, "visual", "label").agg(
        revenue().alias("revenue")
    )
