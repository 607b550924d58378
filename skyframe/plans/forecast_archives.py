"""Jobs that archive decoded forecast values, partitioned by dataset and month or by model run."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from skyframe import storage
from skyframe.functions import names, times
from skyframe.operators import cubes
from skyframe.operators.relational import null_safe_semi_join, only
from skyframe.plans import JobOutput
from skyframe.session import run_concurrently
from skyframe.sources import publishing
from skyframe.sources.archive import Archive, Layout
from skyframe.sources.tables import SCHEMAS
from skyframe.workspace import scratch

_FIELD_SCHEMA = (
    "variable string, level_type string, level double, step_type string, cell_id bigint"
)
_STATISTICS_KEY = (
    "dataset",
    "init_time",
    "step_hours",
    "variable",
    "level_type",
    "level",
    "step_type",
    "cell_id",
)

MONTHLY_LAYOUT = Layout(
    f"""dataset string, init_time timestamp_ntz, step_hours int, member int, {_FIELD_SCHEMA},
    latitude double, longitude double, value float, partition_month date""",
    partition_by=("dataset", "partition_month"),
    sort_by=("init_time", "variable", "step_hours", "cell_id"),
    ranged=True,
)
STATISTICS_LAYOUT = replace(
    MONTHLY_LAYOUT,
    schema=f"""dataset string, init_time timestamp_ntz, step_hours int, {_FIELD_SCHEMA},
    n_members int, mean double, std double, partition_month date""",
)
RUNS_LAYOUT = Layout(
    SCHEMAS["nwp_fields"],
    cubes.RUN,
    ("step_hours", "level", "variable", "cell_id"),
    ranged=True,
)
LEVEL_CUBES_LAYOUT = Layout(
    """model string, init_time timestamp_ntz, step_hours int, level double, variable string, cell_id bigint,
    value float, step_idx int, level_idx int, position bigint""",
    cubes.RUN,
    ("position",),
    ranged=True,
)


def build_monthly_archives(
    fields: DataFrame,
    cells: DataFrame,
    datasets: DataFrame,
    root: str,
    dataset_names: Iterable[str] | None = None,
    months: Iterable[dt.date] | None = None,
) -> JobOutput:
    """Archive the latest delivery of each run by dataset and month, filtered to the dataset's model and area.

    Only the months being built are overwritten. Writes the ``written`` report and quarantines as ``doubtful`` any
    points with an ``unknown_cell`` or ``conflicting_values``. Conflicting values are stored as null.
    """
    selected_datasets = only(datasets, dataset=dataset_names).filter("NOT summarised")
    output = JobOutput.at(fields.sparkSession, root, MONTHLY_LAYOUT)
    return _build_months(
        fields, cells, selected_datasets, months, output, finish=lambda points: points
    )


def build_ensemble_archives(
    fields: DataFrame,
    cells: DataFrame,
    datasets: DataFrame,
    root: str,
    dataset_names: Iterable[str] | None = None,
    months: Iterable[dt.date] | None = None,
) -> JobOutput:
    """Like ``build_monthly_archives``, for datasets that store the ensemble mean and standard deviation."""
    selected_datasets = only(datasets, dataset=dataset_names).filter("summarised")
    output = JobOutput.at(fields.sparkSession, root, STATISTICS_LAYOUT)
    summarise = functools.partial(cubes.ensemble_statistics, key=_STATISTICS_KEY)
    return _build_months(
        fields, cells, selected_datasets, months, output, finish=summarise
    )


def _build_months(
    fields: DataFrame,
    cells: DataFrame,
    datasets: DataFrame,
    months: Iterable[dt.date] | None,
    output: JobOutput,
    finish: Callable[[DataFrame], DataFrame],
) -> JobOutput:
    archive = output.archive
    fields = (
        fields
        if months is None
        else fields.filter(times.in_months("init_time", months))
    )
    geolocated = cubes.with_cell_coordinates(
        cubes.latest_deliveries(null_safe_semi_join(fields, datasets, ["model"])), cells
    )
    key = ["dataset", *cubes.POINT, "latitude", "longitude"]
    reason = (
        when(isnull("latitude"), "unknown_cell")
        .otherwise("conflicting_values")
        .alias("reason")
    )
    with scratch(archive.spark) as materialize:
        points = materialize(
            cubes.merge_duplicates(cubes.in_dataset_areas(geolocated, datasets), key)
        )
        invalid_points = points.filter("latitude IS NULL OR has_conflict").select(
            "dataset", *cubes.POINT, reason
        )
        rows = finish(points.filter("latitude IS NOT NULL")).withColumn(
            "partition_month", times.month_of("init_time")
        )
        written, _ = run_concurrently(
            archive.spark,
            lambda: archive.replace(rows.select(archive.schema.names)),
            lambda: output.reports.quarantine("doubtful", invalid_points),
        )
    output.reports.write("written", archive.summary(written))
    return output


def write_runs(fields: DataFrame, root: str) -> Archive:
    """Write one archive partition per run in ``fields``, fully overwriting any earlier version of that run."""
    archive = Archive(fields.sparkSession, root, RUNS_LAYOUT)
    archive.replace(fields)
    return archive


def write_deliveries(fields: DataFrame, root: str) -> Archive:
    """Like ``write_runs``, but apply multiple deliveries in ascending order with a single pass over ``fields``.

    Each delivery overwrites only the runs it contains. A delivery older than a run's stored version is
    a no-op, and ``Archive.as_of`` reads the snapshot as of any delivery.
    """
    archive = Archive(fields.sparkSession, root, RUNS_LAYOUT)
    archive.replace_in_order(fields, "delivery")
    return archive


def report_reissue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the ``reissues`` report of what each delivery added, dropped and changed in a stored run.

    A reissue overwrites the entire run, so an incomplete one silently drops steps. Only overwritten runs
    are read, and their previous versions must still be retained.
    """
    output = JobOutput.at(spark, root, RUNS_LAYOUT)
    return output.reports.write(
        "reissues", cubes.reissue_changes(output.archive.rewritten().read_history())
    )


def publish_runs(archive: Archive, root: str, **options) -> DataFrame:
    """Publish runs written by ``write_runs`` under date-stamped names and return the ``publishing.publish`` log."""
    published_path = names.published_run_name(*cubes.RUN).alias("published_path")
    log = publishing.publish(
        archive.files().select("*", published_path),
        root,
        storage.join(archive.root, "_failed"),
        **options,
    )
    return archive.partitions().select("*", published_path).join(log, "published_path")


def write_level_cubes(fields: DataFrame, root: str) -> Archive:
    """Write each run's pressure-level cube, sorted by step, level, variable and cell."""
    archive = Archive(fields.sparkSession, root, LEVEL_CUBES_LAYOUT)
    archive.replace(cubes.stack_levels(fields))
    return archive
