"""Revenue calculations and number formatting for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.numbers import number_or_zero, safe_divide

LINE_AMOUNT = "decimal(18,2)"
TOTAL_AMOUNT = "decimal(28,2)"


def line_revenue(
    price: ColumnOrName, quantity: ColumnOrName, discount: ColumnOrName | None = None
) -> Column:
    """Compute ``price * quantity * (1 - discount)``, rounded half-even to the cent. Missing inputs count as 0.

    The result is a decimal, so totals don't depend on summation order. It is null only on overflow.
    """
    amount = number_or_zero(price) * number_or_zero(quantity)
    if discount is not None:
        amount = amount * (1 - number_or_zero(discount))
    cents = F.rint(amount * 100)
    decimal_amount = cents.cast("bigint").cast("decimal(18,0)") * F.lit(Decimal("0.01"))
    return F.when(F.abs(cents) < 1e18, decimal_amount.cast(LINE_AMOUNT))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate amounts into an exact sum, optionally filtered by ``where``. Return 0 if there are none."""
    amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_AMOUNT)


def rate_mean_components(rate: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return the columns to sum for the mean of finite rates: a decimal part, an overflow part and a 0/1 count.

    The decimal part is the rate to six places, which makes the mean independent of partitioning. Rates of
    magnitude 1e22 or more overflow that type; they have no fractional part and are summed as doubles.
    """
    decimal_rate = as_column(rate).try_cast("decimal(28,6)")
    is_finite = F.abs(rate) < float("inf")
    return (
        decimal_rate,
        F.when(is_finite & (F.abs(rate) >= 1e22), as_column(rate)),
        F.when(is_finite, 1).otherwise(0),
    )


def mean_rate(
    exact: ColumnOrName, overflow: ColumnOrName, count: ColumnOrName
) -> Column:
    """Compute the mean from the summed ``rate_mean_components``. Return null if there are no finite rates."""
    return safe_divide(
        F.coalesce(as_column(exact).cast("double"), F.lit(0))
        + F.coalesce(overflow, F.lit(0)),
        count,
    )


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute the percentage change, treating a null ``current`` as 0. Return 0 if ``previous`` is null or 0."""
    return (
        safe_divide(F.coalesce(current, F.lit(0)) - as_column(previous), previous, 0.0)
        * 100
    )


def format_rupees(amount: ColumnOrName) -> Column:
    """Format an amount with Indian digit grouping (last three integer digits, then pairs): ``-Rs.1,23,456.00``."""
    amount = as_column(amount).cast("decimal(38,2)")
    grouped = F.regexp_replace(
        F.abs(amount).cast("string"), r"(\d)(?=(\d\d)*\d{3}\.)", "$1,"
    )
    return F.concat(F.when(amount < 0, "-Rs.").otherwise("Rs."), grouped)


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators: ``1,234,567``."""
    return F.format_number(count, 0)


def format_percent(percent: ColumnOrName) -> Column:
    """Format a percentage with two decimal places: ``12.50%``."""
    return F.concat(as_column(percent).cast("decimal(38,2)").cast("string"), F.lit("%"))
