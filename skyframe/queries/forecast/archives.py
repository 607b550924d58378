"""Queries that write forecast archives and read them back, replaying recorded provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, regexp_extract

from skyframe.operators import cubes
from skyframe.operators.regridding import RegularGrid
from skyframe.operators.relational import union_all
from skyframe.plans import forecast_archives, regridded_runs, run_archives, run_stores
from skyframe.presets import ICON_MODELS, REGRID_MAX_KM
from skyframe.sources import grid_files, publishing
from skyframe.sources.tables import Tables
from skyframe.sources.transports import RecordedTransport
from skyframe.workspace import materialize, make_unique_location


def _build_icon_runs(tables: Tables, job: str) -> DataFrame:
    root = make_unique_location(tables.spark, job)
    publish_root = make_unique_location(tables.spark, "published")
    transport = RecordedTransport(tables["provider_files"])
    output = run_archives.build_icon_archives(
        tables.requests(job), transport, root, publish_root
    )
    return run_archives.read_icon_runs(output.archive)


def icon_europe_run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish one cube per requested regional ICON run from its compressed files."""
    return _build_icon_runs(Tables(spark, data_dir), "icon_eu")


def icon_global_run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cube per requested global ICON run, reading cell coordinates from separate files."""
    return _build_icon_runs(Tables(spark, data_dir), "icon_global")


def icon_cube_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published ICON fields after each of two passes: first fetch attempts only, then all attempts."""
    tables, snapshots = Tables(spark, data_dir), []
    fetch_attempts = tables["provider_files"]
    root = make_unique_location(spark, "icon")
    publish_root = make_unique_location(spark, "published")
    for pass_no, responses in enumerate(
        [fetch_attempts.filter("attempt = 1"), fetch_attempts], 1
    ):
        run_archives.build_icon_archives(
            tables.requests(*ICON_MODELS),
            RecordedTransport(responses),
            root,
            publish_root,
        )
        fields = run_stores.read_fields(run_stores.list_stores(spark, publish_root))
        snapshots.append(materialize(fields.withColumn("pass_no", lit(pass_no))))
    path = regexp_extract("path", "/(.*)", 1).alias("path")
    field_columns = "variable", "step_hours", col("level").cast("int")
    return union_all(snapshots).select(
        "pass_no", "job", "base_url", path, *field_columns, "init_time", "field_values"
    )


def icon_global_regrid(
    spark: SparkSession,
    data_dir: str,
    grid: RegularGrid = RegularGrid(),
    max_km: float = REGRID_MAX_KM,
) -> DataFrame:
    """Regrid each requested global ICON run onto a regular grid using nearest-neighbour interpolation."""
    tables = Tables(spark, data_dir)
    requests = tables.requests("icon_global")
    transport = RecordedTransport(tables["provider_files"])
    blocks = run_archives.build_icon_archives(
        requests, transport, make_unique_location(spark, "icon")
    ).archive.read()
    output = regridded_runs.regrid_runs(
        blocks, make_unique_location(spark, "regridded"), grid, max_km
    )
    return regridded_runs.read_regridded(output.archive)


def gfs_run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cube per requested GFS run by merging its 28 step files."""
    tables = Tables(spark, data_dir)
    transport = RecordedTransport(tables["provider_files"])
    output = run_archives.build_gfs_archives(
        tables.requests("gfs"), transport, make_unique_location(spark, "gfs")
    )
    return run_archives.read_gfs_runs(output.archive)


def grid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the most recently served version of each grid file, if readable, into one long-format table."""
    files = grid_files.last_served(Tables(spark, data_dir)["provider_files"])
    return run_archives.read_ingested(
        run_archives.ingest_grids(files, make_unique_location(spark, "grids")).archive
    )


def nwp_monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each forecast dataset's monthly archives from all runs of its model, cropped to its area."""
    tables = Tables(spark, data_dir)
    inputs = tables["nwp_fields"], tables["grid_cells"], tables["datasets"]
    return forecast_archives.build_monthly_archives(
        *inputs, make_unique_location(spark, "forecast-months")
    ).archive.read()


def ensemble_stat_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly archives of the ensemble mean and standard deviation for the ensemble statistics datasets."""
    tables = Tables(spark, data_dir)
    inputs = tables["nwp_fields"], tables["grid_cells"], tables["datasets"]
    return forecast_archives.build_ensemble_archives(
        *inputs, make_unique_location(spark, "ensemble-months")
    ).archive.read()


def run_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivery, including reissues, and summarise each run's archive."""
    archive = forecast_archives.write_deliveries(
        Tables(spark, data_dir)["nwp_fields"], make_unique_location(spark, "runs")
    )
    return cubes.summarise_runs(archive.read())


def run_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each run's archive with its commit number, row and step counts, and ``current`` flag."""
    archive = forecast_archives.write_deliveries(
        Tables(spark, data_dir)["nwp_fields"], make_unique_location(spark, "runs")
    )
    versions = archive.read_history().groupBy(
        *cubes.RUN, "delivery", "commit_no", "current"
    )
    return versions.agg(
        count("*").alias("n_rows"), count_distinct("step_hours").alias("n_steps")
    )


def run_reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points inserted, deleted and updated by the new delivery, per reissued run and variable."""
    archive = forecast_archives.write_deliveries(
        Tables(spark, data_dir)["nwp_fields"], make_unique_location(spark, "runs")
    )
    return forecast_archives.report_reissue_changes(spark, archive.root)


def archive_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run and return its published path, row count, cell count and size in bytes."""
    archive = forecast_archives.write_runs(
        Tables(spark, data_dir)["nwp_fields"], make_unique_location(spark, "runs")
    )
    publish_root = make_unique_location(spark, "published")
    publish_log = forecast_archives.publish_runs(archive, publish_root)
    return (
        publishing.read_published(spark, publish_root, "cell_id bigint")
        .groupBy("published_path")
        .agg(count("*").alias("n_rows"), count_distinct("cell_id").alias("n_cells"))
        .join(publish_log, "published_path")
        .select(*cubes.RUN, "published_path", "n_rows", "n_cells", "n_bytes")
    )


def cube_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each run's pressure-level fields by ascending step and level, and add their axis indices."""
    fields = Tables(spark, data_dir)["nwp_fields"]
    return forecast_archives.write_level_cubes(
        fields, make_unique_location(spark, "levels")
    ).read()
