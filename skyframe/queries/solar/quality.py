"""Data quality checks and models for meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import meters, models, nearest
from skyframe.plans import meter_archives
from skyframe.sources.reports import Reports
from skyframe.sources.tables import Tables
from skyframe.workspace import make_unique_location


def pv_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by error type and arrival date, and quarantine the invalid rows."""
    tables = Tables(spark, data_dir)
    root = make_unique_location(spark, "audit")
    return meter_archives.audit_readings(
        tables["pv_readings"], tables["pv_systems"], root
    )["verdicts"]


def pv_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slot completeness and total energy per system and day."""
    return meters.daily_completeness(Tables(spark, data_dir)["pv_readings"])


def pv_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a system sent no usable readings."""
    return meters.find_outages(Tables(spark, data_dir)["pv_readings"])


def pv_period_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sums of each system's 5-minute readings with its 30-minute readings."""
    return meters.reconcile_periods(Tables(spark, data_dir)["pv_readings"])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that arrive after their month has closed, and those that arrive a further month later."""
    return meters.count_late_arrivals(Tables(spark, data_dir)["pv_readings"])


def pv_reporting_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting systems per day, per month and overall."""
    return meters.estimate_reporting_systems(Tables(spark, data_dir)["pv_readings"])


def pv_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IDs with at least 1% of a month's readings, such as a factory ID shared by many loggers."""
    return meters.find_heavy_hitters(Tables(spark, data_dir)["pv_readings"])


def pv_nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest forecast grid cell to each system, to check whether the archived areas cover the fleet."""
    tables = Tables(spark, data_dir)
    return nearest.nearest_cell(tables["pv_systems"], tables["grid_cells"])


def pv_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict solar yield from archived irradiance and write the error on held-out systems to the ``errors`` report."""
    tables = Tables(spark, data_dir)
    predictions = models.predict_yield(
        tables["pv_readings"],
        tables["pv_systems"],
        tables["nwp_fields"],
        tables["grid_cells"],
    )
    Reports(spark, make_unique_location(spark, "yield-model")).write(
        "errors", models.prediction_errors(predictions)
    )
    return predictions


def pv_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster systems by daily generation profile, which reveals roof orientation and clock errors."""
    return models.cluster_profiles(
        models.daily_profiles(Tables(spark, data_dir)["pv_readings"]), k
    )
