"""Standalone queries for each step of filtering raw meter readings by owner and adding timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import meters
from skyframe.presets import DEFAULT_OWNER
from skyframe.sources.tables import Tables


def owner_filter(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Return the system records that belong to ``owner``."""
    return meters.filter_systems_by_owner(Tables(spark, data_dir)["pv_systems"], owner)


def system_semi_join(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Return the raw readings for the owner's systems, including invalid readings."""
    tables = Tables(spark, data_dir)
    return meters.filter_readings_by_owner(
        tables["pv_readings"], tables["pv_systems"], owner
    )


def utc_localize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a UTC timestamp and partition month to each reading. Both are null if the date is invalid."""
    return meters.with_timestamps(Tables(spark, data_dir)["pv_readings"])
