"""Numeric parsing of raw values, safe division and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.text import strip_text

# A cast alone would also accept '5f', '1d', 'NaN' and 'Infinity'.
_DECIMAL_NUMBER = (
    r"(?U)^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)

# Enough optional decimal places for the smallest double.
_PLAIN_DECIMAL = "0." + "#" * 340


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Exports use NaN for missing values, and Spark sorts it above all other numbers."""
    return F.nanvl(number, F.lit(None))


def is_numeric_text(text: ColumnOrName) -> Column:
    """Check for a decimal number with optional sign and exponent, ignoring surrounding whitespace."""
    return F.rlike(text, F.lit(_DECIMAL_NUMBER))


def text_to_number(text: ColumnOrName) -> Column:
    """Parse the text as a double, returning null if it is not a decimal number."""
    return F.when(is_numeric_text(text), strip_text(text).try_cast("double"))


def number_or_zero(number: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(number), F.lit(0.0))


def normalize_key(number: ColumnOrName) -> Column:
    """Convert an ID or phone number stored as a double to a plain string: ``101``, not ``101.0`` or ``1.01E2``."""
    number = as_column(number)
    magnitude = F.abs(number)
    return F.when(
        (magnitude < 1e15) & (number == F.rint(number)),
        number.cast("bigint").cast("string"),
    ).when(
        magnitude < float("inf"),
        F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL)),
    )


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, default: float | None = None
) -> Column:
    """Return the quotient as a double, or ``default`` if either operand is null or the divisor is 0."""
    quotient = F.try_divide(as_column(dividend).cast("double"), divisor)
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def divide_to_hundredths(
    dividend: ColumnOrName, count: ColumnOrName, half_even: bool = True
) -> Column:
    """Divide an exact numeric value by a count and round to two decimal places. Return null if the count is 0.

    Ties round to even if ``half_even`` is set, otherwise away from zero. Rounding uses the remainder because
    Spark's decimal division loses precision and could turn a near tie into an exact tie.
    """
    dividend = as_column(dividend).cast("decimal(38,6)")
    count = as_column(count)
    hundredths = F.try_multiply(F.abs(dividend), F.lit(100))
    remainder = F.try_mod(hundredths, count)
    truncated = F.try_divide(hundredths - remainder, count)
    tie_rounds_up = truncated % 2 == 1 if half_even else F.lit(True)
    rounds_up = (remainder * 2 > count) | ((remainder * 2 == count) & tie_rounds_up)
    magnitude = (truncated + rounds_up.cast("int")) / 100
    return (
        F.when(dividend < 0, -magnitude).otherwise(magnitude).try_cast("decimal(18,2)")
    )
