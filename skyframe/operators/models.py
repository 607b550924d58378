"""Baseline models that check whether the archives are suitable for training. All are fitted using aggregations."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count_if,
    covar_pop,
    expr,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from skyframe.functions.numbers import clip, finite_or_null, is_finite
from skyframe.operators import cubes, imagery, meters
from skyframe.operators.relational import look_up
from skyframe.workspace import materialize

_HOURS = range(24)
# IDs divisible by this value are held out from training.
_HOLDOUT_MODULUS = 5


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a least-squares regression with an intercept and return its prediction expression.

    Means and covariances are computed in a single pass. Constant or collinear features get the
    minimum-norm solution. The prediction is null if there are no complete training rows.
    """
    columns = [col(name).cast("double") for name in (*feature_cols, label_col)]
    moments = train_df.dropna(subset=[*feature_cols, label_col]).agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*(array(*(covar_pop(a, b) for b in columns)) for a in columns[:-1])),
    )
    count, means, covariances = moments.first()
    if not count:
        return lit(None).cast("double")
    covariances = np.array(covariances)
    scale = np.sqrt(covariances.diagonal())
    scale[scale == 0] = 1
    weights = np.linalg.lstsq(
        covariances[:, :-1] / np.outer(scale, scale), covariances[:, -1] / scale, 1e-12
    )[0]
    terms = (
        (column - mean) * weight
        for column, mean, weight in zip(columns, means, (weights / scale).tolist())
    )
    return sum(terms, lit(means[-1]))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute RMSE and MAE separately for training and ``held_out`` rows."""
    error = col("predicted") - col("actual")
    return predictions.groupBy("held_out").agg(
        F.count(error).alias("n_rows"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    )


def _half_hourly_energy(readings: DataFrame) -> DataFrame:
    """Return the maximum finite 30-minute energy per system and timestamp."""
    valid_readings = readings.filter("ss_id IS NOT NULL AND period_mins = 30").filter(
        is_finite("energy_wh")
    )
    return (
        meters.filter_valid_dates(valid_readings)
        .groupBy("ss_id", "datetime_gmt")
        .agg(F.max("energy_wh").alias("energy_wh"))
    )


def predict_yield(
    readings: DataFrame,
    systems: DataFrame,
    fields: DataFrame,
    cells: DataFrame,
    model: str = "ifs",
) -> DataFrame:
    """Predict the half-hourly capacity factor from forecast irradiance in the same one-degree grid cell."""
    grid_keys = [
        floor(col(name) + 0.5).alias(f"whole_{name}")
        for name in ("latitude", "longitude")
    ]
    system_capacities = (
        systems.filter(
            is_finite("kwp")
            & (col("kwp") > 0)
            & is_finite("latitude")
            & is_finite("longitude")
        )
        .groupBy("ss_id")
        .agg(*(F.max(name).alias(name) for name in ("kwp", "latitude", "longitude")))
        .select("ss_id", "kwp", *grid_keys)
    )
    irradiance = (
        fields.filter(
            (col("model") == model) & (col("variable") == "dswrf") & is_finite("value")
        )
        .join(cells, "cell_id")
        .groupBy(*grid_keys, cubes.valid_time().alias("datetime_gmt"))
        .agg(avg("value").alias("irradiance"))
    )
    examples = materialize(
        _half_hourly_energy(readings)
        .transform(look_up, system_capacities, ["ss_id"])
        .transform(
            look_up, irradiance, ["whole_latitude", "whole_longitude", "datetime_gmt"]
        )
        .select(
            "ss_id",
            "datetime_gmt",
            "irradiance",
            clip(col("energy_wh") / (500 * col("kwp")), 0.0, 1.0).alias("actual"),
            (col("ss_id") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        )
    )
    prediction = fit_linear(examples.filter("NOT held_out"), ["irradiance"], "actual")
    return examples.withColumn("predicted", clip(prediction, 0.0, 1.0))


def predict_channel(
    scan_lines: DataFrame,
    target: str = "IR_108",
    sources: Sequence[str] = ("IR_087", "IR_120", "WV_073"),
) -> DataFrame:
    """Predict the target channel at each pixel where all source channels have finite values."""
    feature_cols = [f"source_{index}" for index in range(len(sources))]
    key_cols = ["product_id", "y_idx"]
    pivoted = imagery.pivot_channels(scan_lines, [*sources, target], key_cols)
    values = (
        finite_or_null(get(f"pixels_{i}", "x_idx")).alias(name)
        for i, name in enumerate([*feature_cols, "actual"])
    )
    examples = (
        materialize(pivoted)
        .select("*", posexplode("pixels_0").alias("x_idx", "_"))
        .select(
            *key_cols,
            "x_idx",
            *values,
            (col("product_id") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        )
        .dropna(subset=feature_cols)
    )
    prediction = fit_linear(examples.filter("NOT held_out"), feature_cols, "actual")
    return examples.withColumn("predicted", prediction).drop(*feature_cols)


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each system's median energy per hour of day, normalised to sum to 1. All-zero profiles are dropped."""
    medians = (
        _half_hourly_energy(readings.filter("energy_wh >= 0"))
        .groupBy("ss_id", F.hour("datetime_gmt").alias("hour"))
        .agg(F.median("energy_wh").alias("median"))
    )
    medians_by_hour = array(
        *(expr(f"sum(if(hour = {hour}, median, 0))") for hour in _HOURS)
    )
    return (
        medians.groupBy("ss_id")
        .agg(medians_by_hour.alias("medians"), F.sum("median").alias("total"))
        .filter("total > 0")
        .select(
            "ss_id",
            transform("medians", lambda median: median / col("total")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Add ``cluster`` using k-means, iterating until at most a ``tolerance`` fraction of profiles would be reassigned.

    Clusters are initialised from quantiles of the energy-weighted mean hour. This makes the result
    reproducible and never worse than that simple split into east-facing and west-facing systems.
    """
    mean_hour = expr(" + ".join(f"profile[{hour}] * {hour}" for hour in _HOURS))
    profiles = materialize(profiles.withColumn("mean_hour", mean_hour))
    quantiles = profiles.approxQuantile("mean_hour", [i / k for i in range(1, k)], 1e-4)
    cluster = sum(
        ((col("mean_hour") > quantile).cast("int") for quantile in quantiles), lit(0)
    )
    centroid = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    ).alias("mean")

    def collect_cluster_stats(assignment: Column) -> list:
        """Collect each cluster's centroid, reassignment count and size (at most ``k`` rows)."""
        n_reassigned = count_if(assignment != cluster).alias("moved")
        size = F.count("*").alias("size")
        return sorted(
            profiles.groupBy(assignment.alias("cluster"))
            .agg(centroid, n_reassigned, size)
            .collect()
        )

    stats = collect_cluster_stats(cluster)
    for iteration in itertools.count() if stats else ():
        next_cluster = _nearest_centroid([row.mean for row in stats])
        stats = collect_cluster_stats(next_cluster)
        if iteration > 0 and sum(row.moved for row in stats) <= tolerance * sum(
            row.size for row in stats
        ):
            break
        cluster = next_cluster
    return profiles.withColumn("cluster", cluster).drop("mean_hour")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    distances = transform(
        centroid_array,
        lambda centroid, index: struct(
            squared_distance(centroid), index.alias("index")
        ),
    )
    return array_min(distances)["index"]
