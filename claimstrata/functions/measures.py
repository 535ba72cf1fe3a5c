"""Amount, year and ratio expressions with consistent types and rounding across tables and reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when, year

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def year_of(date_col: Column | str) -> Column:
    """Return the calendar year of a date as a smallint."""
    return year(date_col).cast("smallint")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def ratio(
    numerator: Column | str, count: Column | str, precision: int, scale: int
) -> Column:
    """Return ``numerator / count`` rounded half away from zero, or null if the count is 0.

    Integer division avoids double rounding. Decimal division would round the quotient before the
    final rounding step, which can change the result near a tie when counts are large.
    """
    dividend = _to_column(numerator).cast("decimal(26,4)")
    divisor = when(_to_column(count) > 0, _to_column(count))
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    unscaled_value = call_function(
        "div", dividend * (2 * 10**scale) + rounding_offset, divisor * 2
    )
    return (unscaled_value * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def percent(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up."""
    return ratio(_to_column(numerator) * 100, denominator, scale + 3, scale)
