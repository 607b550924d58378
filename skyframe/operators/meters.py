"""Timestamp parsing, filtering, and completeness and data quality checks for solar meter readings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_format,
    date_from_unix_date,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from skyframe.functions import times
from skyframe.functions.numbers import floor_div, is_finite, nan_to_null
from skyframe.operators.relational import (
    computed_once,
    find_gaps,
    look_up,
    null_safe_semi_join,
    get_latest_records,
)
from skyframe.presets import METER_ENDPOINTS, METER_MONTH_OFFSET_HOURS

SERIES_KEY = ("ss_id", "period_mins")
READING_KEY = (*SERIES_KEY, "datetime_gmt")

_MINUTES_PER_DAY = 24 * 60
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_systems_by_owner(systems: DataFrame, owner: str) -> DataFrame:
    """Return the systems whose ``owner_name`` exactly matches ``owner``."""
    return systems.filter(col("owner_name") == owner)


def filter_readings_by_owner(
    readings: DataFrame, systems: DataFrame, owner: str
) -> DataFrame:
    """Return the readings for an owner's systems. Duplicate system rows do not duplicate readings."""
    return null_safe_semi_join(
        readings, filter_systems_by_owner(systems, owner), ["ss_id"]
    )


def with_timestamps(readings: DataFrame) -> DataFrame:
    """Add ``datetime_gmt`` and ``partition_month``, both null for invalid dates. Replace NaN energy with null."""
    return computed_once(
        readings, datetime_gmt=times.parse_meter_date("date")
    ).withColumns(
        {
            "energy_wh": nan_to_null("energy_wh"),
            "partition_month": times.month_of("datetime_gmt", METER_MONTH_OFFSET_HOURS),
        }
    )


def filter_valid_dates(readings: DataFrame) -> DataFrame:
    """Add the timestamp columns and keep only readings with a valid date."""
    return with_timestamps(readings).filter(col("datetime_gmt").isNotNull())


def filter_by_months(readings: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Return timestamped readings in the given partition months, each identified by its first day."""
    # Valid dates sort lexicographically, so the scan can skip other months without parsing them.
    first_month = min(months, default=dt.date.max)
    last_month = max(months, default=dt.date.min)
    candidates = readings.filter(
        col("date").between(str(first_month), str(last_month + dt.timedelta(days=32)))
    )
    return filter_valid_dates(candidates).filter(
        col("partition_month").isin(list(months))
    )


def prune_months(
    readings: DataFrame, partitions: Iterable[tuple[int, dt.date]]
) -> DataFrame:
    """Exclude most readings in the given (period, month) partitions using predicate pushdown.

    Readings on a month's boundary days and readings with invalid dates may remain.
    """
    date_ranges: list[list] = []
    for period, month in sorted(partitions):
        end = (month + min(dt.timedelta(days=31), dt.date.max - month)).replace(day=1)
        if date_ranges and date_ranges[-1][::2] == [period, month]:
            date_ranges[-1][2] = end
        else:
            date_ranges.append([period, month.replace(day=2), end])
    for period, start, end in date_ranges:
        readings = readings.filter(
            f"period_mins != {period} OR date < '{start}' OR date >= '{end}'"
        )
    return readings


def undated(readings: DataFrame) -> DataFrame:
    """Return the readings with an invalid date, leaving their columns unchanged."""
    return readings.filter(times.parse_meter_date("date").isNull())


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with an ID, a known period, a valid date and finite energy, and add their ``slot`` number."""
    is_valid = (
        col("ss_id").isNotNull()
        & col("period_mins").isin(*METER_ENDPOINTS)
        & is_finite("energy_wh")
    )
    slot = times.slot_number("datetime_gmt", col("period_mins"))
    return filter_valid_dates(readings.filter(is_valid)).select(
        *SERIES_KEY, slot.alias("slot"), "received_at", "energy_wh"
    )


def deduplicate_slots(valid_readings: DataFrame, slot_col: str = "slot") -> DataFrame:
    """Keep the latest reading per system, period and slot. ``n_rows`` is the count before deduplication."""
    return get_latest_records(
        valid_readings,
        [*SERIES_KEY, slot_col],
        ["received_at", "energy_wh"],
        count("*").alias("n_rows"),
    )


def slot_totals(valid_readings: DataFrame) -> DataFrame:
    """Deduplicate valid readings, then count systems and sum energy per period and ``slot_start``."""
    return (
        deduplicate_slots(valid_readings, "slot_start")
        .groupBy("period_mins", "slot_start")
        .agg(count("*").alias("n_systems"), F.sum("energy_wh").alias("total_wh"))
    )


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Compute row count, populated slots, completeness ratio and total energy per system, period and day."""
    slots_per_day = _MINUTES_PER_DAY / col("period_mins")
    day = date_from_unix_date(floor(col("slot") / slots_per_day).cast("int"))
    return (
        deduplicate_slots(filter_valid_readings(readings))
        .groupBy(*SERIES_KEY, day.alias("day"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").cast("int").alias("n_slots"),
            (count("*") / slots_per_day).alias("completeness"),
            F.sum("energy_wh").alias("total_wh"),
        )
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of one or more missing slots between valid readings, per system and period."""
    period = col("period_mins")
    return find_gaps(filter_valid_readings(readings), SERIES_KEY, col("slot")).select(
        *SERIES_KEY,
        times.slot_start(col("before") + 1, period).alias("gap_start"),
        times.slot_start("after", period).alias("gap_end"),
        (col("after") - col("before") - 1).alias("n_missing"),
    )


def reconcile_periods(readings: DataFrame, tolerance_wh: float = 1.0) -> DataFrame:
    """Compare each 30-minute reading with the sum of its six 5-minute slots; ``agrees`` is null if some are missing."""
    is_30min = col("period_mins") == 30
    is_5min = col("period_mins") == 5
    half_hours = (
        deduplicate_slots(filter_valid_readings(readings))
        .groupBy(
            "ss_id", floor_div(col("slot") * col("period_mins"), 30).alias("half_hour")
        )
        .agg(
            F.max(when(is_30min, col("energy_wh"))).alias("wh_30min"),
            count_if(is_5min).cast("int").alias("n_5min"),
            F.sum(when(is_5min, col("energy_wh"))).alias("wh_5min"),
        )
        .filter("wh_30min IS NOT NULL AND n_5min > 0")
    )
    within_tolerance = (
        F.round(F.abs(col("wh_30min") - col("wh_5min")), 3) <= tolerance_wh
    )
    return half_hours.withColumns(
        {
            "half_hour": times.slot_start("half_hour", 30),
            "agrees": when(col("n_5min") == 6, within_tolerance),
        }
    )


def with_validation_result(readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Add ``verdict``: the first failed validation rule, or ``ok``. Capacity is the system's maximum listed ``kwp``."""
    capacities = (
        systems.filter(col("ss_id").isNotNull())
        .groupBy("ss_id")
        .agg(F.max(when(is_finite("kwp") & (col("kwp") > 0), col("kwp"))).alias("_kwp"))
        .withColumn("_listed", lit(True))
    )
    period = col("period_mins")
    energy = col("energy_wh")
    timestamp = col("_time")
    validation_result = (
        when(col("ss_id").isNull(), "no_id")
        .when(col("_listed").isNull(), "unknown_system")
        .when(timestamp.isNull(), "bad_date")
        .when(~period.isin(*METER_ENDPOINTS), "off_slot")
        .when(times.to_micros(timestamp) % times.minutes(period) != 0, "off_slot")
        .when(energy.isNull() | ~is_finite(energy), "missing_value")
        .when(energy < 0, "negative")
        .when(energy * 60 > col("_kwp") * 1000 * period, "over_capacity")
        .otherwise("ok")
    )
    joined = computed_once(
        look_up(readings, capacities, ["ss_id"], "left"),
        _time=times.parse_meter_date("date"),
    )
    return computed_once(joined, verdict=validation_result).select(
        *readings.columns, "verdict"
    )


def count_validation_results(validated_readings: DataFrame) -> DataFrame:
    """Count rows and distinct systems per arrival day, period and ``verdict``."""
    day = col("received_at").cast("date").alias("received_day")
    return validated_readings.groupBy(day, "period_mins", "verdict").agg(
        count("*").alias("n_rows"), count_distinct("ss_id").alias("n_systems")
    )


def count_late_arrivals(readings: DataFrame, lag_months: int = 1) -> DataFrame:
    """Count readings received after month end, and after a further ``lag_months``, per period and month."""
    arrival_month = times.month_of("received_at", METER_MONTH_OFFSET_HOURS)
    delay_micros = times.to_micros("received_at") - times.to_micros("datetime_gmt")
    return (
        filter_valid_dates(readings)
        .groupBy("period_mins", "partition_month")
        .agg(
            count("*").alias("n_readings"),
            count_if(arrival_month > col("partition_month")).alias("n_after_close"),
            count_if(arrival_month > add_months("partition_month", lag_months)).alias(
                "n_after_lag"
            ),
            floor_div(F.max(delay_micros), times.SECOND).alias("max_delay_seconds"),
        )
    )


def estimate_reporting_systems(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct systems per period at daily, monthly and all-time grains.

    HyperLogLog sketches are built once per day, then merged for the monthly and all-time estimates.
    """
    daily_sketches = (
        filter_valid_dates(readings.filter(col("ss_id").isNotNull()))
        .groupBy("period_mins", col("datetime_gmt").cast("date").alias("day"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("ss_id", _SKETCH_BITS).alias("systems"),
        )
    )
    labels_by_grain = create_map(
        *(lit("day"), date_format("day", "yyyy-MM-dd")),
        *(lit("month"), date_format("day", "yyyy-MM")),
        *(lit("all"), lit("all")),
    )
    return (
        daily_sketches.select("*", explode(labels_by_grain).alias("grain", "label"))
        .groupBy("period_mins", "grain", "label")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("systems")).alias("n_systems"),
        )
    )


def find_heavy_hitters(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the systems that account for at least ``min_percent`` of the readings received in a month.

    Partial aggregation reduces the data to one row per system and month, so exact counts cost nothing extra.
    """
    system_counts = (
        readings.filter(col("ss_id").isNotNull() & col("received_at").isNotNull())
        .groupBy(times.month_of("received_at").alias("received_month"), "ss_id")
        .agg(count("*").alias("n_estimate"))
    )
    monthly_totals = system_counts.groupBy("received_month").agg(
        F.sum("n_estimate").alias("n_total")
    )
    return system_counts.join(monthly_totals, "received_month").filter(
        col("n_estimate") * 100 >= col("n_total") * min_percent
    )
