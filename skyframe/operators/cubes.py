"""Forecast cubes in long format: one row per point, keyed by run, field and grid cell.

Providers send duplicate points, sometimes with different values. Duplicates are merged using their min and max
finite value, which supports partial aggregation, is order-independent, and reveals a conflict when the two differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    assert_true,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    isnull,
    lag,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from skyframe.functions import names, times
from skyframe.functions.numbers import finite_or_null, is_finite
from skyframe.operators.relational import (
    with_preceding_count,
    look_up,
    get_latest_records,
)
from skyframe.workspace import materialize

RUN = ("model", "init_time")
FIELD = ("step_hours", "member", "variable", "level_type", "level", "step_type")
POINT = (*RUN, *FIELD, "cell_id")

_QUANTITY = ("model", "variable", "level_type", "level")
_PRESSURE = "isobaricInhPa"


def _value_and_conflict_aggs(value: Column) -> tuple[Column, Column]:
    """Return aggregates for the finite value (null unless unique) and a flag for conflicting finite values."""
    min_value = F.min(finite_or_null(value))
    max_value = F.max(finite_or_null(value))
    return when(min_value == max_value, min_value), ~min_value.eqNullSafe(max_value)


def merge_duplicates(fields: DataFrame, key: Sequence[str] = POINT) -> DataFrame:
    """Deduplicate to one row per key, with its finite ``value`` (null unless unique) and ``has_conflict``."""
    value, has_conflict = _value_and_conflict_aggs(col("value"))
    return fields.groupBy(*key).agg(
        value.alias("value"), has_conflict.alias("has_conflict")
    )


def latest_deliveries(fields: DataFrame) -> DataFrame:
    """Keep only each run's latest delivery, since a reissue replaces the entire run."""
    latest = materialize(fields.groupBy(*RUN).agg(F.max("delivery").alias("delivery")))
    return look_up(fields, latest, [*RUN, "delivery"])


def reissue_changes(fields: DataFrame) -> DataFrame:
    """Compare each ``delivery`` with the one it ``replaced``, per run and variable.

    Counts added, dropped, changed and unchanged points. Values are resolved as in ``merge_duplicates``, and going
    to or from null counts as a change. ``max_change`` is the largest absolute difference between non-null values.
    Runs with a single delivery produce no rows.
    """
    previous_delivery = lag("delivery").over(
        Window.partitionBy(*RUN).orderBy("delivery")
    )
    delivery_pairs = (
        fields.select(*RUN, "delivery")
        .distinct()
        .withColumn("replaced", previous_delivery)
        .filter("replaced IS NOT NULL")
    )
    exploded_pairs = delivery_pairs.selectExpr(
        *RUN,
        "delivery AS reissue",
        "replaced",
        "explode(array(replaced, delivery)) AS delivery",
    )
    is_new = col("delivery") == col("reissue")
    (old, _), (new, _) = (
        _value_and_conflict_aggs(when(condition, col("value").cast("double")))
        for condition in (~is_new, is_new)
    )
    return (
        look_up(fields, materialize(exploded_pairs), [*RUN, "delivery"])
        .groupBy(*POINT, "reissue", "replaced")
        .agg(
            bool_or(~is_new).alias("was"),
            bool_or(is_new).alias("stays"),
            old.alias("old"),
            new.alias("new"),
        )
        .groupBy(*RUN, col("reissue").alias("delivery"), "replaced", "variable")
        .agg(
            expr("count_if(NOT was) AS n_added"),
            expr("count_if(NOT stays) AS n_dropped"),
            expr("count_if(was AND stays AND NOT old <=> new) AS n_changed"),
            expr("count_if(was AND stays AND old <=> new) AS n_unchanged"),
            expr("max(abs(new - old)) AS max_change"),
        )
    )


def filter_instantaneous(fields: DataFrame) -> DataFrame:
    """Keep instantaneous fields from deterministic runs, excluding time averages and ensemble members."""
    return fields.filter("member = 0 AND step_type = 'instant'")


def valid_time() -> Column:
    """Return the forecast valid time: ``init_time`` plus ``step_hours``."""
    return times.add_micros("init_time", col("step_hours").cast("bigint") * times.HOUR)


def rename_gfs_variables(fields: DataFrame) -> DataFrame:
    """Keep surface, above-ground and pressure-level fields, and give them unambiguous variable names."""
    renamed = names.gfs_variable("variable", "level_type", "step_type")
    return fields.withColumn("variable", renamed).filter("variable IS NOT NULL")


def with_cell_coordinates(fields: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each cell's ``latitude`` and ``longitude``, or null for cells missing from the grid."""
    return look_up(
        fields, cells.select("cell_id", "latitude", "longitude"), ["cell_id"], "left"
    )


def in_dataset_areas(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Join each point to every ``dataset`` of its model whose bounding box contains it.

    Points without coordinates cannot be ruled out, so they are kept for the caller to quarantine.
    """

    def in_bounds(coordinate: str, min_col: str, max_col: str) -> Column:
        return col(coordinate).between(
            coalesce(min_col, coordinate), coalesce(max_col, coordinate)
        )

    in_bbox = in_bounds("longitude", "min_lon", "max_lon") & in_bounds(
        "latitude", "min_lat", "max_lat"
    )
    return (
        points.join(datasets, "model")
        .filter(in_bbox | isnull("latitude"))
        .select("dataset", *points.columns)
    )


def to_wide(
    fields: DataFrame, variables: Sequence[str], strict: bool = False
) -> DataFrame:
    """Pivot one model's variables into columns. Single-level variables use ``pressure_level`` 0.

    Conflicting values become null and are flagged by ``has_conflict``; with ``strict`` they raise an error instead.
    """
    variable_aggs = {
        name: _value_and_conflict_aggs(when(col("variable") == name, col("value")))
        for name in variables
    }
    level = when(col("level_type") == _PRESSURE, col("level")).otherwise(0.0)
    wide = (
        fields.filter(col("variable").isin(list(variables)))
        .groupBy("init_time", "step_hours", level.alias("pressure_level"), "cell_id")
        .agg(
            *(value.alias(name) for name, (value, _) in variable_aggs.items()),
            array_contains(
                array(*(has_conflict for _, has_conflict in variable_aggs.values())),
                True,
            ).alias("has_conflict"),
        )
    )
    if not strict:
        return wide
    error_message = concat_ws(
        " ",
        lit("conflicting values at"),
        col("init_time").cast("string"),
        "step_hours",
        "cell_id",
    )
    return wide.filter(assert_true(~col("has_conflict"), error_message).isNull())


def conflicts(fields: DataFrame) -> DataFrame:
    """Return points with conflicting duplicates. The expensive distinct counts run only on those few points."""
    finite_fields = fields.filter(is_finite("value"))
    conflicting_keys = materialize(
        merge_duplicates(finite_fields).filter("has_conflict").select(*POINT)
    )
    return (
        look_up(finite_fields, conflicting_keys, POINT)
        .groupBy(*POINT)
        .agg(
            count_distinct("value").cast("int").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (count_distinct("delivery", "value") > count_distinct("delivery")).alias(
                "within_delivery"
            ),
        )
    )


def stack_levels(fields: DataFrame) -> DataFrame:
    """Return each run's pressure-level points with their ``step_idx``, ``level_idx`` and ``position`` in the cube."""
    sort_cols = ["step_hours", "level", "variable", "cell_id"]
    pressure_fields = filter_instantaneous(fields).filter(
        col("level_type") == _PRESSURE
    )
    cube = with_preceding_count(
        merge_duplicates(pressure_fields, [*RUN, *sort_cols]).drop("has_conflict"),
        RUN,
        sort_cols,
        "position",
    )
    axes = {"step_idx": "step_hours", "level_idx": "level"}
    ranks = {
        name: dense_rank().over(Window.partitionBy(*RUN).orderBy(axis)) - 1
        for name, axis in axes.items()
    }
    axis_indices = materialize(
        pressure_fields.select(*RUN, *axes.values()).distinct().withColumns(ranks)
    )
    return cube.join(axis_indices, [*RUN, *axes.values()]).select(
        *RUN, *sort_cols, "value", *axes, "position"
    )


def ensemble_statistics(
    members: DataFrame, key: Sequence[str], sample: bool = False
) -> DataFrame:
    """Compute ``n_members``, ``mean`` and ``std`` (population unless ``sample``). Expects one row per member."""
    value = col("value").cast("double")
    stddev = stddev_samp(value) if sample else stddev_pop(value)
    return members.groupBy(*key).agg(
        count(value).cast("int").alias("n_members"),
        avg(value).alias("mean"),
        stddev.alias("std"),
    )


def summarise_runs(fields: DataFrame) -> DataFrame:
    """Summarise each run and variable: latest delivery, row and step counts, and count and range of finite values."""
    finite_value = finite_or_null("value")
    return fields.groupBy(*RUN, "variable").agg(
        F.max("delivery").alias("delivery"),
        count("*").alias("n_rows"),
        count_distinct("step_hours").cast("int").alias("n_steps"),
        count(finite_value).alias("n_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def run_completeness(fields: DataFrame) -> DataFrame:
    """Return each run's expected and actual field counts, and its incomplete variables and steps.

    A variable or step is incomplete if the run has fewer fields for it than the model has across all runs.
    Comparing counts avoids a cross join of runs and fields.
    """
    run_fields = materialize(
        fields.groupBy(*RUN, *FIELD).agg(
            (count_if(is_finite("value")) > 0).alias("present")
        )
    )
    present_fields = run_fields.filter("present")
    axes = ["variable", "step_hours"]

    def count_fields(df: DataFrame, *key: str) -> DataFrame:
        """Count fields per key and variable (with a null step), and per key and step (with a null variable)."""
        counts = df.groupingSets([[*key, axis] for axis in axes], *key, *axes).count()
        return counts.select(*key, struct(*axes).alias("part"), "count")

    def build_summary_aggs(name: str, should_collect: Column) -> list[Column]:
        total = F.sum(when(col("part.variable").isNotNull(), col("count"))).alias(
            f"n_{name}"
        )
        return [total, collect_list(when(should_collect, col("part"))).alias(name)]

    expected_counts = count_fields(
        present_fields.select("model", *FIELD).distinct(), "model"
    )
    actual_counts = count_fields(present_fields, *RUN).join(
        expected_counts.withColumnRenamed("count", "due"), ["model", "part"]
    )
    incomplete = array_except(
        coalesce("expected", array()), coalesce("present", array())
    )
    return (
        run_fields.select(*RUN)
        .distinct()
        .join(
            expected_counts.groupBy("model").agg(
                *build_summary_aggs("expected", lit(True))
            ),
            "model",
            "left",
        )
        .join(
            actual_counts.groupBy(*RUN).agg(
                *build_summary_aggs("present", col("count") == col("due"))
            ),
            list(RUN),
            "left",
        )
        .select(
            *RUN,
            "n_expected",
            "n_present",
            sort_array(array_compact(incomplete["variable"])).alias("short_variables"),
            sort_array(array_compact(incomplete["step_hours"])).alias("short_steps"),
        )
        .fillna(0)
    )


def latest_forecast(fields: DataFrame) -> DataFrame:
    """Build one time series per quantity and cell, using the latest run with a finite value at each valid time."""
    key = [*_QUANTITY, "cell_id", "valid_time"]
    version_cols = ["init_time", "delivery", "received_at", "value"]
    finite_fields = (
        filter_instantaneous(fields)
        .filter(is_finite("value"))
        .withColumn("valid_time", valid_time())
    )
    latest = get_latest_records(
        finite_fields.select(*key, *version_cols, "step_hours"), key, version_cols
    )
    return latest.select(*key, "init_time", "step_hours", "value")


def lead_errors(fields: DataFrame) -> DataFrame:
    """Compute forecast errors by lead time against the model's analysis (step 0) for the same valid time and cell."""
    series_key = [*_QUANTITY, "cell_id"]
    points = merge_duplicates(
        filter_instantaneous(fields), [*series_key, "init_time", "step_hours"]
    ).filter("value IS NOT NULL")
    points = points.select(
        *series_key,
        "step_hours",
        valid_time().alias("valid_time"),
        col("value").cast("double"),
    )
    analyses = points.filter("step_hours = 0").select(
        *series_key, "valid_time", col("value").alias("analysis")
    )
    error = col("value") - col("analysis")
    return (
        points.filter("step_hours > 0")
        .join(analyses, [*series_key, "valid_time"])
        .groupBy(*_QUANTITY, "step_hours")
        .agg(
            count("*").alias("n_pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
