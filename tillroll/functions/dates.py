"""Parsing of mixed-format date columns, and calendar attributes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.numbers import nan_to_null, text_to_number

# Spreadsheet date serials count days from this epoch; the largest serial is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
LAST_SERIAL = 2_958_465

# Date formats used by sales systems, in order of precedence. Ambiguous dates are parsed month-first.
SALES_DATE_FORMATS = (
    "M-d-yyyy",
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
    "yyyyMMdd",
    "yyyy/M/d",
    "M/d/yyyy",
    "d-M-yyyy",
    "d/M/yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
)
DAY_FIRST_FORMATS = ("d-M-yyyy", "d/M/yyyy", "yyyy-M-d")

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Year, month and day are capture groups. Months only match up to 12, so 19-02-2026 falls through to a later format.
_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MMM": "([A-Za-z]{3})",
    "MM": "(0[1-9]|1[0-2])",
    "M": "(0?[1-9]|1[0-2])",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "m": "[0-5]?[0-9]",
    "s": "[0-5]?[0-9]",
    "'T'": "T",
    ".": r"\.",
}
_FIELD = re.compile("|".join(map(re.escape, _FIELD_PATTERNS)))


def serial_to_date(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial to a date. Fractional and out-of-range values become null."""
    serial = nan_to_null(serial)
    is_serial = (serial == F.rint(serial)) & serial.between(1, LAST_SERIAL)
    return F.when(is_serial, F.date_add(F.lit(SERIAL_EPOCH), serial.cast("int")))


def parse_text_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date using the first match in ``formats``, ignoring surrounding whitespace. Return null if invalid.

    Trying Spark's date parser on each format would cost a JVM exception per mismatch. Instead, one regex
    normalizes all numeric-month formats to year-month-day, and another handles formats with a month name.
    """
    candidates = []
    if numeric_formats := [
        date_format for date_format in formats if "MMM" not in date_format
    ]:
        candidates.append(_normalize_to_ymd(text, numeric_formats).try_cast("date"))
    if month_name_formats := [
        date_format for date_format in formats if "MMM" in date_format
    ]:
        normalized = _normalize_to_ymd(text, month_name_formats)
        candidates.append(
            F.when(normalized != "--", F.try_to_date(normalized, "yyyy-MMM-d"))
        )
    return F.coalesce(*candidates)


def _normalize_to_ymd(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Rewrite the text as year-month-day using the first matching format, or as ``--`` if none matches.

    Each part of the replacement references that field's capture group in every format; unmatched groups are empty.
    """
    all_formats = "|".join(formats)
    pattern = _FIELD.sub(lambda match: _FIELD_PATTERNS[match[0]], all_formats)
    groups = [field[0] for field in _FIELD.findall(all_formats) if field[0] in "yMd"]
    parts = [
        "".join(f"${index}" for index, group in enumerate(groups, 1) if group == part)
        for part in "yMd"
    ]
    return F.regexp_replace(
        text, rf"(?sU)^(?:\s*+(?:{pattern})\s*\z|.*)", "-".join(parts)
    )


def parse_mixed_date(
    text: ColumnOrName, formats: Sequence[str] = SALES_DATE_FORMATS
) -> Column:
    """Parse a sale date as a spreadsheet serial, falling back to ``formats``. Return null if both fail."""
    return F.coalesce(
        serial_to_date(text_to_number(text)), parse_text_date(text, formats)
    )


def parse_dayfirst_date(text: ColumnOrName) -> Column:
    """Parse a day-first or ISO date, as used in manually maintained spreadsheets."""
    return parse_text_date(text, DAY_FIRST_FORMATS)


def date_parse_method(text: ColumnOrName, parsed_date: ColumnOrName) -> Column:
    """Return how ``parse_mixed_date`` derived ``parsed_date`` from the text: 'serial', 'string' or 'failed'."""
    is_serial = F.isnotnull(serial_to_date(text_to_number(text)))
    return (
        F.when(is_serial, "serial")
        .when(F.isnotnull(parsed_date), "string")
        .otherwise("failed")
    )


def month_name(date: ColumnOrName) -> Column:
    """Return the full English name of the date's month."""
    return F.try_element_at(F.lit(MONTH_NAMES), F.month(date))


def day_name(date: ColumnOrName) -> Column:
    """Return the full English name of the date's weekday."""
    return F.get(F.lit(DAY_NAMES), F.weekday(date))


def quarter_label(date: ColumnOrName) -> Column:
    """Return the date's quarter as 'Q1' to 'Q4'."""
    return F.try_element_at(F.lit(["Q1", "Q2", "Q3", "Q4"]), F.quarter(date))


def calendar_columns(date: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Return year, month, month name and quarter columns for ``withColumns``. All are null for a null date."""
    return {
        f"{prefix}year": F.year(date),
        f"{prefix}month": F.month(date),
        f"{prefix}month_name": month_name(date),
        f"{prefix}quarter": quarter_label(date),
    }


def week_columns(date: ColumnOrName) -> dict[str, Column]:
    """Return columns for the ISO week, day of week (Monday = 1), day name and weekend flag (Saturday or Sunday)."""
    return {
        "week_of_year": F.weekofyear(date),
        "day_of_week": F.weekday(date) + 1,
        "day_name": day_name(date),
        "is_weekend": F.weekday(date) >= 5,
    }
