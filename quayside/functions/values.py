"""Numeric, date and timestamp helpers, independent of the session time zone and ANSI mode."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def is_finite(number: Column) -> Column:
    """Check whether a number is neither infinite nor NaN, which Spark sorts above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def is_positive(number: Column) -> Column:
    """Check whether a number is finite and greater than zero."""
    return (number > 0) & (number < float("inf"))


def finite(number: Column) -> Column:
    """Return a number if it is finite, and null otherwise."""
    return when(is_finite(number), number)


def valid_date_or_null(date_col: Column) -> Column:
    """Return null for dates outside years 1-9999. Spark accepts years such as 0000 and 12345."""
    return when(year(date_col).between(1, 9999), date_col)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return valid_date_or_null(text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date_col.cast("string"), "-", 2)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform truncating integer division without converting to floating point."""
    return call_function("div", dividend.cast("long"), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return integer_divide(micros_between(start, end), MICROS_PER_SECOND)
