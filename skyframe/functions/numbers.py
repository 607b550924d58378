"""Column expressions for missing values, integer arithmetic and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

_DECIMAL = r"\A[ \t]*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?[ \t]*\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_missing(value: Column | str) -> Column:
    """Check whether a value is null or NaN."""
    return isnull(value) | isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), as_column(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), as_column(value))


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this propagates nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def inclusive_range(start: Column | int, end: Column | int) -> Column:
    """Return the integers in ``[start, end]``. If ``end < start``, return null rather than a descending array."""
    start, end = lit(start), lit(end)
    return when(start <= end, sequence(start, end))


def exceeds_percent(part: Column | str, total: Column | str, percent: float) -> Column:
    """Check whether ``part`` exceeds ``percent`` of ``total``, avoiding division rounding errors at the threshold."""
    return as_column(part) * 100 > as_column(total) * percent


def parse_finite(text: Column | str) -> Column:
    """Parse a finite decimal number, returning null if invalid. A plain cast would also accept ``1d``."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(_DECIMAL), number)
