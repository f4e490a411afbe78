"""Clean manually maintained sheets, choosing a cleaning strategy for each column from its name and data type."""

from collections.abc import Sequence
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions import quoted
from tillroll.functions.dates import parse_dayfirst_date
from tillroll.functions.numbers import nan_to_null
from tillroll.functions.text import strip_text, title_text
from tillroll.operators.conform import contains_keyword
from tillroll.operators.dedupe import drop_exact_duplicates
from tillroll.operators.fill import fill_unknown, forward_fill, impute_median
from tillroll.session import checkpoint

# Keywords in a column name that identify a string column as a date or a label.
DATE_KEYWORDS = ("date", "time", "day")
LABEL_KEYWORDS = ("category", "region", "status", "type", "name")


class CleaningStrategy(Enum):
    """How a column is normalized and how its missing values are filled."""

    KEY = "stripped if it is text, and never filled"
    DATE = "read day first if it is text, and filled from the previous row"
    NUMBER = "filled with the median, then made positive"
    LABEL = "stripped, title-cased and filled with a constant"
    TEXT = "stripped and filled with a constant"
    OTHER = "left alone"


def choose_cleaning_strategy(field: StructField) -> CleaningStrategy:
    """Choose a column's cleaning strategy from its name and data type."""
    if contains_keyword(field.name, "id"):
        return CleaningStrategy.KEY
    if isinstance(field.dataType, NumericType):
        return CleaningStrategy.NUMBER
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return CleaningStrategy.DATE
    if not isinstance(field.dataType, StringType):
        return CleaningStrategy.OTHER
    if any(contains_keyword(field.name, keyword) for keyword in DATE_KEYWORDS):
        return CleaningStrategy.DATE
    return (
        CleaningStrategy.LABEL
        if any(contains_keyword(field.name, keyword) for keyword in LABEL_KEYWORDS)
        else CleaningStrategy.TEXT
    )


def get_columns_by_strategy(
    sheet: DataFrame, *strategies: CleaningStrategy, skip: Sequence[str] = ()
) -> list[str]:
    """Return the names of the raw sheet's columns that use one of ``strategies``, excluding those in ``skip``."""
    return [
        field.name
        for field in sheet.schema
        if field.name not in skip and choose_cleaning_strategy(field) in strategies
    ]


def normalize_sheet(
    sheet: DataFrame,
    *aggregates: Column,
    order: str = "row_id",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the sheet, normalize strings and parse dates, without filling missing values.

    Rows are compared on their raw values, treating NaN as null. ``aggregates`` are computed per duplicate group.
    """
    without_nan = {
        name: nan_to_null(quoted(name))
        for name, dtype in sheet.dtypes
        if dtype in ("double", "float")
    }
    dedup_columns = [name for name in sheet.columns if name != order]
    string_fields = [
        field
        for field in sheet.schema
        if isinstance(field.dataType, StringType) and field.name not in scope
    ]
    deduplicated = drop_exact_duplicates(
        sheet.withColumns(without_nan), dedup_columns, order, *aggregates
    )
    return deduplicated.withColumns(
        {
            field.name: _normalize_text(field.name, choose_cleaning_strategy(field))
            for field in string_fields
        }
    )


def clean_sheet(
    sheet: DataFrame,
    order: str = "row_id",
    scope: Sequence[str] = (),
    missing_text: str = "Unknown",
) -> DataFrame:
    """Drop exact duplicates, keeping the first by ``order``, and apply each column's ``CleaningStrategy``.

    Use ``scope`` when the table holds several sheets, so that medians and forward fills are computed per sheet.
    """
    skip = (order, *scope)
    date_columns = get_columns_by_strategy(sheet, CleaningStrategy.DATE, skip=skip)
    numeric_columns = get_columns_by_strategy(sheet, CleaningStrategy.NUMBER, skip=skip)
    df = normalize_sheet(sheet, order=order, scope=scope)
    if date_columns:
        # Checkpoint because forward-filling dates scans the rows three more times.
        df = checkpoint(df)
    df = forward_fill(
        impute_median(df, numeric_columns, scope), date_columns, order, scope
    )
    df = fill_unknown(
        df,
        get_columns_by_strategy(
            sheet, CleaningStrategy.LABEL, CleaningStrategy.TEXT, skip=skip
        ),
        missing_text,
    )
    return df.selectExpr(
        *[
            (
                f"abs({quoted(name)}) AS {quoted(name)}"
                if name in numeric_columns
                else quoted(name)
            )
            for name in sheet.columns
        ]
    )


@cache
def _normalize_text(name: str, treatment: CleaningStrategy) -> Column:
    normalize = {
        CleaningStrategy.DATE: parse_dayfirst_date,
        CleaningStrategy.LABEL: title_text,
    }.get(treatment, strip_text)
    return normalize(quoted(name))
