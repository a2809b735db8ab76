"""Exact ratios of counts and amounts, rounded half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnan, lit, try_divide, when


def known(value: Column) -> Column:
    """Convert NaN to null. Point-of-sale data uses both for missing values."""
    return when(~isnan(value), value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_cents(amount: Column) -> Column:
    """Convert a line amount to integer cents, which are much faster to sum and divide than decimals."""
    return (amount * 100).cast("bigint")


def from_cents(total_cents: Column) -> Column:
    """Convert a sum of cents to an exact decimal amount. A bigint sum supports amounts up to 9 * 10^16."""
    return (total_cents.cast("decimal(20,0)") * Decimal("0.01")).cast("decimal(22,2)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero. Exact for integers and decimals."""
    return call_function("div", dividend, lit(divisor))


def ratio(
    numerator: Column, denominator: Column, *, times: int = 1, digits: int = 2
) -> Column:
    """Return ``times * numerator / denominator`` as a rounded double, or null if the denominator is 0.

    Accepts integers and decimals. The quotient is truncated to one extra digit and rounded as a scaled integer.
    That digit determines the rounding exactly, whereas floating-point error could round a tie the wrong way.
    """
    scale = 10 ** (digits + 1)
    return (
        F.round(
            integer_divide(
                numerator * (times * scale), when(denominator != 0, denominator)
            ),
            -1,
        )
        / scale
    )


def average_or_zero(amount: Column, count: Column) -> Column:
    """Return the average amount, or 0 if the count is 0."""
    return coalesce(ratio(amount, count), lit(0.0))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or 0 if the total is 0."""
    return coalesce(ratio(value, total, times=100), lit(0.0))


def mean(total: Column, count: Column) -> Column:
    """Compute the rounded mean from a sum and a count, returning null if there are no values.

    Casting a sum of doubles to eight decimal places removes floating-point error that depends on summation order.
    A mean too large for this is returned as an unrounded double.
    """
    approx_mean = try_divide(total.cast("double"), count)
    return coalesce(
        when(F.abs(approx_mean) < 1e15, ratio(total.try_cast("decimal(30,8)"), count)),
        approx_mean,
    )


def change_pct(current: Column, previous: Column, digits: int) -> Column:
    """Return the percentage change relative to ``abs(previous)``, or null if ``previous`` is null or 0."""
    return ratio(current - previous, F.abs(previous), times=100, digits=digits)
