"""Conversions between ``yyyy-MM`` strings and month indices (``year * 12 + month - 1``) used for arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    lit,
    lpad,
    make_date,
    month,
    monthname,
    pmod,
    when,
    year,
)

MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def booking_month(order_year: Column, order_month: Column) -> Column:
    """Return the reporting month index, using the order's year even if the line is dated in the next year."""
    return order_year.cast("bigint") * 12 + order_month - 1


def calendar_month(order_date: Column) -> Column:
    """Return the month index of the order date."""
    return booking_month(year(order_date), month(order_date))


def format_month(month_index: Column) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return year_month(floor(month_index / 12), pmod(month_index, 12) + 1)


def year_month(order_year: Column, order_month: Column) -> Column:
    """Format the booking month as ``yyyy-MM``."""
    return concat(
        order_year.cast("string"), lit("-"), lpad(order_month.cast("string"), 2, "0")
    )


def format_month_label(month_index: Column) -> Column:
    """Format a month index as a display label, such as ``Jan 2022``."""
    month_name = monthname(
        make_date(lit(2000), (pmod(month_index, 12) + 1).cast("int"), lit(1))
    )
    return concat_ws(" ", month_name, floor(month_index / 12).cast("string"))


def is_month(text: Column) -> Column:
    """Check whether the string exactly matches ``yyyy-MM``."""
    return text.rlike(rf"\A{MONTH_PATTERN}\z")


def parse_month(text: Column) -> Column:
    """Parse a ``yyyy-MM`` string into a month index, returning null for invalid input."""
    return when(
        is_month(text),
        booking_month(
            text.substr(1, 4).try_cast("int"), text.substr(6, 2).try_cast("int")
        ),
    )
