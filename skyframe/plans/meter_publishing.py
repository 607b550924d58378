"""Jobs that keep meter archives under their public names, such as ``2024/03/202403_30min.parquet``.

Each name is a folder of plain Parquet that holds every reading once, so it needs no special reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from skyframe import storage
from skyframe.functions import names, times
from skyframe.operators import calendars, meters
from skyframe.operators.relational import look_up, null_safe_semi_join
from skyframe.plans import meter_archives
from skyframe.presets import DEFAULT_OWNER, METER_ENDPOINTS
from skyframe.session import run_concurrently, overriding
from skyframe.sources import publishing
from skyframe.sources.archive import Archive, Layout
from skyframe.sources.reports import Reports
from skyframe.sources.tables import SCHEMAS
from skyframe.workspace import scratch, scratch_folder

# Published files store a timezone-aware timestamp, under the column name that downstream consumers expect.
PUBLISHED_SCHEMA = f"{SCHEMAS['pv_readings']}, datetime_GMT timestamp"

_STAGING_LAYOUT = Layout(
    f"{PUBLISHED_SCHEMA}, published_path string",
    ("published_path",),
    ("datetime_GMT", "ss_id"),
)
_READING_COLUMNS = ("ss_id", "period_mins", "date", "energy_wh", "received_at")
_WINDOW_KEY = ("dataset", "window_start", "window_end")


def publish_archive(
    spark: SparkSession,
    root: str,
    public_root: str,
    periods: Iterable[int] | None = None,
    months: Sequence[dt.date] = (),
    years: Sequence[int] = (),
    **options,
) -> DataFrame:
    """Publish the monthly archive at ``root`` by month and by year, overwriting only the paths whose rows changed.

    The ``months`` and ``years`` filters select whole years, since a year must hold exactly the rows of its months.
    Returns the ``published`` report, with each path's ``kind``, ``row_count`` and ``outcome``. If a path cannot
    be written, it keeps its existing rows and the job raises; a rerun then publishes only the remaining paths.
    """
    years = {*years, *(month.year for month in months)}
    target_months = [
        dt.date(year, month, 1) for year in years for month in range(1, 13)
    ] or None
    readings = (
        Archive(spark, root, meter_archives.MONTHLY_LAYOUT)
        .within(period_mins=periods, partition_month=target_months)
        .read()
    )
    paths = (
        struct(
            lit(kind).alias("kind"),
            build_path("partition_month", "period_mins").alias("published_path"),
        )
        for kind, build_path in {
            "month": names.meter_month_name,
            "year": names.meter_year_name,
        }.items()
    )
    readings_with_paths = readings.select("*", inline(array(*paths)))
    checksum = F.sum(
        xxhash64(*_READING_COLUMNS, *map(isnull, _READING_COLUMNS)).cast(
            "decimal(20, 0)"
        )
    )
    windows = readings_with_paths.groupBy("published_path", "kind").agg(
        count("*").alias("row_count"),
        concat_ws(":", count("*"), checksum).alias("version"),
    )
    outcome = when(col("published_version") == col("version"), "unchanged").otherwise(
        "published"
    )
    with scratch(spark) as materialise:
        windows = materialise(
            publishing.with_published_version(windows, public_root).withColumn(
                "outcome", outcome
            )
        )
        _publish(
            readings_with_paths,
            windows.filter("outcome = 'published'"),
            public_root,
            storage.join(root, "_failed"),
            **options,
        )
        return Reports(spark, root).write(
            "published", windows.drop("version", "published_version")
        )


def backfill(
    datasets: DataFrame,
    readings: DataFrame,
    systems: DataFrame,
    root: str,
    as_of: dt.datetime,
    owner: str = DEFAULT_OWNER,
) -> DataFrame:
    """Backfill the partitions of the monthly meter datasets that are due at ``as_of`` and missing under ``root``.

    Only readings received before ``as_of`` are included. Open and held-back months are not due, stored months are never
    modified, and partially written months are treated as missing. Returns the ``windows`` report, which marks each due
    window as ``built``, ``kept`` or ``empty``, and quarantines the owner's ``bad_dates``.
    """
    spark = readings.sparkSession
    reports = Reports(readings.sparkSession, root)
    period = coalesce(
        *(when(col("dataset") == f"passiv_{n}min_monthly", n) for n in METER_ENDPOINTS)
    )
    datasets = datasets.withColumn("period_mins", period).filter(
        "period_mins IS NOT NULL"
    )
    path = names.meter_month_name("window_start", period).alias("published_path")
    due_windows = calendars.due_windows(datasets, as_of).select(*_WINDOW_KEY, path)
    readings = readings.filter(col("received_at") < times.time_literal(as_of))

    with scratch(spark) as materialise:
        due_windows = materialise(publishing.with_published_version(due_windows, root))
        missing_windows = due_windows.filter("published_version IS NULL")
        # Valid date strings sort chronologically, so the scan can skip readings outside the range of missing months.
        date_bounds = F.min("window_start").cast("date"), date_add(
            F.max("window_end").cast("date"), 1
        )
        start_date, end_date = missing_windows.agg(
            *(bound.cast("string") for bound in date_bounds)
        ).first()
        owner_readings = meters.filter_valid_dates(
            meters.filter_readings_by_owner(
                readings.filter(col("date").between(start_date, end_date)),
                systems,
                owner,
            )
        )
        owner_readings = look_up(
            owner_readings,
            datasets.select("period_mins", "dataset", "unit", "offset_hours"),
            ["period_mins"],
        )
        backfill_readings = look_up(
            calendars.assign_windows(owner_readings, "datetime_gmt"),
            missing_windows,
            _WINDOW_KEY,
        )
        versioned_windows = missing_windows.withColumn(
            "version", lit(as_of.isoformat())
        )
        publish_log, _ = run_concurrently(
            spark,
            lambda: _publish(
                backfill_readings,
                versioned_windows,
                root,
                storage.join(root, "_failed"),
            ),
            lambda: meter_archives.quarantine_bad_dates(
                readings, systems, owner, reports
            ),
        )
        outcome = (
            when(isnotnull("published_version"), "kept")
            .when(isnull("outcome"), "empty")
            .otherwise("built")
        )
        windows = due_windows.join(publish_log, "published_path", "left").withColumn(
            "outcome", outcome
        )
        return reports.write(
            "windows", windows.select(*_WINDOW_KEY, "published_path", "outcome")
        )


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Return the readings published under ``root``, with their ``published_path`` and ``datetime_gmt`` timestamp."""
    datetime_gmt = times.from_micros(unix_micros("datetime_GMT")).alias("datetime_gmt")
    return publishing.read_published(spark, str(root), PUBLISHED_SCHEMA).select(
        "published_path", *_READING_COLUMNS, datetime_gmt
    )


def _publish(
    readings: DataFrame, windows: DataFrame, root: str, failed_root: str, **options
) -> DataFrame:
    """Publish the readings for each ``published_path`` in ``windows`` with its ``version``, and return the log."""
    spark = readings.sparkSession
    utc_timestamp = timestamp_micros(times.to_micros("datetime_gmt")).alias(
        "datetime_GMT"
    )
    readings = null_safe_semi_join(readings, windows, ["published_path"]).select(
        *_READING_COLUMNS, utc_timestamp, "published_path"
    )
    with scratch_folder(spark) as folder:
        staging_archive = Archive(spark, folder, _STAGING_LAYOUT)
        with overriding(
            spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            files = staging_archive.files(staging_archive.replace(readings))
        files = files.join(
            windows.select("published_path", "version").distinct(), "published_path"
        )
        publish_log = publishing.publish(files, root, failed_root, **options)
    if failure := publish_log.filter("outcome = 'failed'").first():
        raise OSError(f"cannot publish {failure.published_path}: {failure.error}")
    return publish_log
