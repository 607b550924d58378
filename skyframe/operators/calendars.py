"""Dataset calendars: due windows, stored partitions and dependencies between windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split_part,
    when,
)

from skyframe.functions import times
from skyframe.functions.numbers import inclusive_range
from skyframe.operators.relational import computed_once

_ARCHIVE_FILE = r"(?s)\A(.*)/archive/[^/]+/\d{8}/[^/]+\z"


def _number(timestamp: Column) -> Column:
    return times.window_number(timestamp, col("unit"), col("offset_hours"))


def _window_start(window_number: Column) -> Column:
    return times.window_start(window_number, col("unit"), col("offset_hours"))


def _windows(
    datasets: DataFrame, first_window: Column, last_window: Column
) -> DataFrame:
    """Explode each row into its calendar's windows numbered ``first_window..last_window``, inclusive."""
    return datasets.select(
        "*",
        posexplode(inclusive_range(first_window, last_window)).alias(
            "_index", "_number"
        ),
    ).select(
        *datasets.columns,
        _window_start(col("_number")).alias("window_start"),
        _window_start(col("_number") + 1).alias("window_end"),
        (col("_index") + 1).alias("window_no"),
    )


def due_windows(datasets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return each dataset's windows that ended by ``as_of``, except the last ``lag_windows`` to allow for late data."""
    first_window = (
        _number(times.add_micros(col("start_date").cast("timestamp_ntz"), -1)) + 1
    )
    last_window = (
        _number(times.time_literal(as_of)) - 1 - greatest("lag_windows", lit(0))
    )
    return _windows(datasets, first_window, last_window).select(
        "dataset", "window_start", "window_end", "window_no"
    )


def assign_windows(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for ``time_col``, using each row's ``unit`` and ``offset_hours``."""
    window_number = _number(col(time_col))
    return df.withColumns(
        {
            "window_start": _window_start(window_number),
            "window_end": _window_start(window_number + 1),
        }
    )


def overlapping_windows(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the source windows that overlap each request. Yearly datasets are derived from monthly ones.

    Window numbers are computed from the request's bounds, which avoids an interval join.
    """
    start, end = col("start_at"), col("end_at")
    source_dataset = regexp_replace("dataset", r"_yearly\z", "_monthly").alias(
        "source_dataset"
    )
    calendars = datasets.select(
        col("dataset").alias("source_dataset"), "unit", "offset_hours"
    )
    request_ranges = (
        requests.filter(start < end)
        .select("request_id", start, end, source_dataset)
        .join(calendars, "source_dataset")
    )
    is_contained = (start <= col("window_start")) & (col("window_end") <= end)
    return _windows(
        request_ranges, _number(start), _number(times.add_micros(end, -1))
    ).select(
        "request_id",
        "window_start",
        "window_end",
        "source_dataset",
        is_contained.alias("wholly_inside"),
    )


def archive_files(listing: DataFrame) -> DataFrame:
    """Filter to paths matching ``{root}/archive/{dataset}/{window_day}/{name}`` and parse those parts into columns."""
    slash = lit("/")
    return computed_once(
        listing.filter(
            col("path").contains("/archive/") & col("path").rlike(_ARCHIVE_FILE)
        ),
        root=regexp_extract("path", _ARCHIVE_FILE, 1),
        dataset=split_part("path", slash, lit(-3)),
        window_day=times.parse_digits(split_part("path", slash, lit(-2)), 8).cast(
            "date"
        ),
        name=split_part("path", slash, lit(-1)),
    ).filter("window_day IS NOT NULL")


def partition_stats(listing: DataFrame) -> DataFrame:
    """Summarise the data files, size and last modification time of each archive partition in a storage listing."""
    return (
        archive_files(listing.filter(col("path").endswith(".parquet")))
        .groupBy("root", "dataset", "window_day")
        .agg(
            count("*").alias("n_files"),
            count_if(col("n_bytes") == 0).alias("n_empty"),
            F.sum("n_bytes").alias("total_bytes"),
            array_join(sort_array(collect_list("name")), ", ").alias("files"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def backfill_plan(
    listing: DataFrame, datasets: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Return each listed archive's due windows that are ``absent`` or ``unfinished`` (no non-empty Parquet file)."""
    has_data = col("name").endswith(".parquet") & (col("n_bytes") > 0)
    partitions = (
        archive_files(listing)
        .groupBy("root", "dataset", "window_day")
        .agg(F.max(has_data).alias("stored"))
    )
    expected_windows = due_windows(datasets, as_of).withColumn(
        "window_day", col("window_start").cast("date")
    )
    reason = when(col("stored").isNull(), "absent").otherwise("unfinished")
    return (
        partitions.select("root", "dataset")
        .distinct()
        .join(expected_windows, "dataset")
        .join(partitions, ["root", "dataset", "window_day"], "left")
        .filter(~col("stored").eqNullSafe(True))
        .select("root", "dataset", "window_start", "window_end", reason.alias("reason"))
    )
