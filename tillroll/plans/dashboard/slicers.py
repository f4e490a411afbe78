"""Slicers: filter by one selection, or evaluate a visual for every selection at once."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError

Slicers = Mapping[str, Collection]

# Flag columns that distinguish a slicer set to "all" from one that selects null.
ALL_FLAGS = {
    "year": "all_years",
    "quarter": "all_quarters",
    "category": "all_categories",
    "city": "all_cities",
    "channel": "all_channels",
}


def apply_slicers(
    df: DataFrame, slicers: Slicers, ignore: Collection[str] = ()
) -> DataFrame:
    """Filter to rows matching a selected value of every slicer not in ``ignore``; None matches null."""
    for name, values in validate_slicers(df, slicers).items():
        if name not in ignore:
            is_selected = F.col(name).isin(
                [value for value in values if value is not None]
            )
            df = df.filter(
                is_selected | F.isnull(name) if None in values else is_selected
            )
    return df


def validate_slicers(df: DataFrame, slicers: Slicers) -> Slicers:
    """Validate the slicers against the schema and return them with 'yyyy-MM-dd' dates parsed; raise if invalid."""
    dtypes = dict(df.dtypes)
    if unknown := [name for name in slicers if name not in dtypes]:
        raise InputError(f"Unknown slicer {', '.join(unknown)}")
    return {
        name: _validate_slicer_values(name, values, dtypes[name])
        for name, values in slicers.items()
    }


def get_selection_columns(slicers: Sequence[str]) -> list[str]:
    """Return the columns that identify a selection: each slicer's "all" flag and its value."""
    return [name for slicer in slicers for name in (ALL_FLAGS[slicer], slicer)]


def aggregate_by_selection(
    cells: DataFrame, slicers: Sequence[str], by: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate measures per ``by`` group for every selection with sales; each slicer is set to one value or all."""
    slicer_subsets = [
        subset
        for size in range(len(slicers) + 1)
        for subset in combinations(slicers, size)
    ]
    grouped = cells.groupingSets(
        [[*subset, *by] for subset in slicer_subsets], *slicers, *by
    ).agg(
        *[
            F.expr(f"grouping({slicer}) = 1 AS {ALL_FLAGS[slicer]}")
            for slicer in slicers
        ],
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return grouped.select(*get_selection_columns(slicers), *by, *measures)


def _validate_slicer_values(name: str, values: Collection, dtype: str) -> Collection:
    value_type = {"string": str, "int": int, "boolean": bool, "date": date}.get(
        dtype, object
    )
    is_collection = isinstance(values, Collection) and not isinstance(values, str)
    if is_collection and value_type is date:
        with suppress(ValueError):
            values = [
                date.fromisoformat(value) if isinstance(value, str) else value
                for value in values
            ]
    if not is_collection or not all(
        value is None or isinstance(value, value_type) for value in values
    ):
        raise InputError(
            f"The slicer {name} takes a list of {dtype} values, not {values!r}"
        )
    return values
