"""Time arithmetic on ``timestamp_ntz`` columns containing UTC timestamps.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    make_date,
    pmod,
    regexp_replace,
    rint,
    rpad,
    substring,
    translate,
    trunc,
    unix_date,
    when,
    year,
)

from skyframe.functions.numbers import as_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SCAN_GRID_MINUTES = 5

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_METER_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_DAYS_FROM_SUNDAY_TO_EPOCH = 4


def as_utc(moment: dt.datetime) -> dt.datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def time_literal(moment: dt.datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return as_column(timestamp) + expr(_MICROSECOND) * lit(micros).cast("bigint")


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return add_micros(expr(_EPOCH), as_column(micros))


def minutes(count: Column | int) -> Column:
    """Convert minutes to microseconds."""
    return lit(count).cast("bigint") * MINUTE


def slot_number(timestamp: Column | str, period_mins: Column | int) -> Column:
    """Return the index of the ``period_mins``-minute slot containing a timestamp, counted from the Unix epoch."""
    return floor_div(to_micros(timestamp), minutes(period_mins))


def next_slot_number(timestamp: Column | str, period_mins: Column | int) -> Column:
    """Return the index of the first slot that starts at or after a timestamp."""
    return -floor_div(-to_micros(timestamp), minutes(period_mins))


def slot_start(index: Column | str, period_mins: Column | int) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return from_micros(as_column(index) * minutes(period_mins))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return slot_start(slot_number(timestamp, 60), 60)


def month_of(timestamp: Column | str, offset_hours: int = 0) -> Column:
    """Return the first day of a timestamp's month, where months start ``offset_hours`` after midnight on the 1st."""
    shifted = (
        add_micros(timestamp, -offset_hours * HOUR)
        if offset_hours
        else as_column(timestamp)
    )
    return trunc(shifted.cast("date"), "month")


def months_between(
    start: dt.datetime, end: dt.datetime, offset_hours: int = 0
) -> list[dt.date]:
    """List the months, as defined by ``month_of``, that overlap ``[start, end)``."""
    bounds = (
        as_utc(bound) - dt.timedelta(hours=offset_hours)
        for bound in (start, end - dt.datetime.resolution)
    )
    first_month, last_month = (bound.year * 12 + bound.month - 1 for bound in bounds)
    return [
        dt.date(index // 12, index % 12 + 1, 1)
        for index in range(first_month, last_month + 1)
    ]


def in_months(timestamp: Column | str, months: Iterable[dt.date]) -> Column:
    """Check whether a timestamp is in the month of any given date, using ranges for Parquet predicate pushdown."""
    timestamp = as_column(timestamp)
    predicate = lit(False)
    for month in months:
        start = lit(month.replace(day=1))
        predicate |= (timestamp >= start.cast("timestamp_ntz")) & (
            timestamp < add_months(start, 1).cast("timestamp_ntz")
        )
    return predicate


def scan_number(sensing_end: Column | str) -> Column:
    """Return the epoch-based index of the 5-minute boundary nearest a scan's end time, rounding ties to even."""
    return rint(to_micros(sensing_end) / (SCAN_GRID_MINUTES * MINUTE)).cast("bigint")


def scan_time(sensing_end: Column | str) -> Column:
    """Return a scan's archive timestamp: its end time rounded to the nearest 5 minutes."""
    return slot_start(scan_number(sensing_end), SCAN_GRID_MINUTES)


def parse_meter_date(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_METER_DATE), text.try_cast("timestamp_ntz"))


def parse_digits(text: Column | str, length: int) -> Column:
    """Parse a timestamp with exactly the first ``length`` digits of ``yyyyMMddHHmmss``, returning null if invalid."""
    text = as_column(text)
    formatted = regexp_replace(
        rpad(text, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return when(
        text.rlike(rf"\A(?!0000)\d{{{length}}}\z"), formatted.try_cast("timestamp_ntz")
    )


def format_digits(timestamp: Column | str, length: int) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` plus any fractional seconds, truncated to ``length`` characters."""
    return substring(
        translate(as_column(timestamp).cast("string"), "-: ", ""), 1, length
    )


def format_day(timestamp: Column | str, pattern: str) -> Column:
    """Format the date part of a timestamp using a date-only pattern."""
    return date_format(as_column(timestamp).cast("date"), pattern)


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with the UTC offset, including six-digit microseconds if nonzero."""
    text = translate(as_column(timestamp).cast("string"), " ", "T")
    return concat(
        when(text.contains("."), rpad(text, 26, "0")).otherwise(text), lit("+00:00")
    )


def window_number(
    timestamp: Column | str, unit: Column, offset_hours: Column
) -> Column:
    """Return the index of the week (starting Sunday), month or year containing a timestamp, or null for other units.

    Windows start ``offset_hours`` after midnight, and consecutive windows have consecutive indices.
    """
    day = add_micros(timestamp, -minutes(offset_hours * 60)).cast("date")
    return (
        when(
            unit == "week",
            floor_div(unix_date(day) + _DAYS_FROM_SUNDAY_TO_EPOCH, 7).cast("int"),
        )
        .when(unit == "month", year(day) * 12 + F.month(day) - 1)
        .when(unit == "year", year(day))
    )


def window_start(index: Column, unit: Column, offset_hours: Column) -> Column:
    """Return the start timestamp of a window, given its index from ``window_number``."""
    day = (
        when(
            unit == "week", date_from_unix_date(index * 7 - _DAYS_FROM_SUNDAY_TO_EPOCH)
        )
        .when(
            unit == "month",
            make_date(floor_div(index, 12), pmod(index, lit(12)) + 1, lit(1)),
        )
        .when(unit == "year", make_date(index, lit(1), lit(1)))
    )
    return add_micros(day.cast("timestamp_ntz"), minutes(offset_hours * 60))
