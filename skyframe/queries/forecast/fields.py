"""Queries that merge, aggregate and validate decoded forecast values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import cubes
from skyframe.sources.tables import Tables

GFS_COLUMNS = (
    "t_surface_instant",
    "dswrf_surface_avg",
    "prate_surface_instant",
    "prate_surface_avg",
    "t2m_instant",
    "u10_instant",
    "t",
    "u",
)


def variable_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter GFS values to the archived level types and rename the variables to their cube names."""
    return cubes.rename_gfs_variables(
        Tables(spark, data_dir)["nwp_fields"].filter("model = 'gfs'")
    )


def cell_coords_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cell latitude and longitude to all forecast values, with nulls for cells missing from the grid."""
    tables = Tables(spark, data_dir)
    return cubes.with_cell_coordinates(tables["nwp_fields"], tables["grid_cells"])


def ensemble_stats(
    spark: SparkSession, data_dir: str, sample: bool = False
) -> DataFrame:
    """Compute the ensemble mean and standard deviation for every cell, using each run's latest delivery."""
    members = cubes.merge_duplicates(
        cubes.latest_deliveries(Tables(spark, data_dir)["nwp_fields"]).filter(
            "member > 0"
        )
    )
    return cubes.ensemble_statistics(
        members, [name for name in cubes.POINT if name != "member"], sample
    )


def cube_merge(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = GFS_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Pivot the GFS variables to one column each, aligned on their shared coordinates."""
    fields = Tables(spark, data_dir)["nwp_fields"].filter(
        "model = 'gfs' AND member = 0"
    )
    return cubes.to_wide(cubes.rename_gfs_variables(fields), variables, strict)


def cube_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate forecast points with conflicting values, which would fail a strict merge."""
    return cubes.conflicts(Tables(spark, data_dir)["nwp_fields"])


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's incomplete variables and steps, compared with other runs of the same model."""
    return cubes.run_completeness(Tables(spark, data_dir)["nwp_fields"])


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each model's overlapping runs into one time series per cell, keeping the latest forecast."""
    return cubes.latest_forecast(Tables(spark, data_dir)["nwp_fields"])


def forecast_lead_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time, to help detect mislabelled steps and corrupt runs."""
    return cubes.lead_errors(Tables(spark, data_dir)["nwp_fields"])
