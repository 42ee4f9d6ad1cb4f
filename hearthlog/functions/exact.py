"""Exact arithmetic on durations.

Durations stay in integer microseconds until output, so floating-point error never turns a week of
exactly 40 hours into overtime, regardless of Spark's aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def sum_micros(micros: Column | str) -> Column:
    """Aggregate durations into an exact decimal sum, or null if there are none.

    A 64-bit sum overflows at about 600 million typical visits, or a few dozen with mistyped years.
    Whole seconds and remainders are summed separately to keep per-row arithmetic in 64 bits.
    """
    micros = as_column(micros)
    seconds = F.sum(trunc_div(micros, SECOND)).cast("decimal(19,0)")
    return seconds * SECOND + F.sum(micros % SECOND)


def to_minutes(micros: Column | str) -> Column:
    """Convert microseconds to fractional minutes."""
    return as_column(micros).cast("double") / MINUTE


def to_hours(micros: Column | str) -> Column:
    """Convert microseconds to fractional hours."""
    return as_column(micros).cast("double") / HOUR


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int, unit: int = 1
) -> Column:
    """Return the ratio of two integers in ``unit``s, rounded to ``decimals`` places.

    Ties round away from zero, and the denominator must be positive. Uses decimal arithmetic
    because doubles would round 23/80 to 28.7% instead of 28.8%.
    """
    scale = 10**decimals
    dividend = as_column(numerator).cast("decimal(38,0)") * (2 * scale)
    divisor = as_column(denominator).cast("decimal(38,0)") * unit
    adjusted_dividend = when(dividend < 0, dividend - divisor).otherwise(
        dividend + divisor
    )
    return trunc_div(adjusted_dividend, divisor * 2) / float(scale)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the range ``[lower_bound, upper_bound]``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
