"""Tests for sketches and models, checked against error bounds rather than exact values."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyframe.operators import meters, models
from skyframe.queries import statements
from skyframe.queries.satellite import images
from skyframe.queries.solar import quality
from tests.support import assert_same_rows, run_sql, query_shared_definition

YIELD_EXAMPLES_SQL = """-- uses: dated_readings
    SELECT ss_id, datetime_gmt, irradiance, least(greatest(max(energy_wh) / (500 * kwp), 0), 1) AS actual,
           ss_id % 5 = 0 AS held_out
    FROM dated_readings
    JOIN (
        SELECT ss_id, max(kwp) AS kwp, floor(max(latitude) + 0.5) AS north, floor(max(longitude) + 0.5) AS east
        FROM pv_systems WHERE kwp > 0 AND isfinite(kwp) AND isfinite(latitude) AND isfinite(longitude) GROUP BY ss_id
    ) USING (ss_id)
    JOIN (
        SELECT floor(latitude + 0.5) AS north, floor(longitude + 0.5) AS east,
               init_time + to_hours(step_hours) AS datetime_gmt, avg(value) AS irradiance
        FROM nwp_fields JOIN grid_cells USING (cell_id)
        WHERE model = 'ifs' AND variable = 'dswrf' AND isfinite(value) GROUP BY ALL
    ) USING (north, east, datetime_gmt)
    WHERE period_mins = 30 AND isfinite(energy_wh)
    GROUP BY ss_id, datetime_gmt, irradiance, kwp"""
INFILL_EXAMPLES_SQL = """-- uses: image_pixels
    SELECT product_id, y_idx, x_idx, max(value) FILTER (variable = 'IR_108') AS actual, product_id % 5 = 0 AS held_out,
           max(value) FILTER (variable = 'IR_087') AS a, max(value) FILTER (variable = 'IR_120') AS b,
           max(value) FILTER (variable = 'WV_073') AS c
    FROM image_pixels WHERE isfinite(value) GROUP BY ALL HAVING a + b + c IS NOT NULL"""
HOURLY_MEDIANS_SQL = """-- uses: dated_readings
    SELECT ss_id, hour(datetime_gmt) AS hour, median(energy) AS median
    FROM (
        SELECT ss_id, datetime_gmt, max(energy_wh) AS energy FROM dated_readings
        WHERE period_mins = 30 AND ss_id IS NOT NULL AND isfinite(energy_wh) AND energy_wh >= 0 GROUP BY ALL
    ) GROUP BY ALL"""


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_as_good_as_least_squares(
    predictions, examples, key: list[str], features: list[str]
) -> None:
    merged = examples.to_pandas().merge(
        predictions.select([*key, "predicted"]).to_pandas()
    )
    assert np.isfinite(merged.predicted).all()
    merged = merged.dropna()
    design = np.column_stack([np.ones(len(merged)), merged[features]])
    test_mask = merged.held_out.to_numpy()
    baseline = (
        design @ np.linalg.lstsq(design[~test_mask], merged.actual[~test_mask])[0]
    )
    assert test_mask.any()
    assert np.linalg.norm(
        (merged.predicted - merged.actual)[test_mask]
    ) <= 1.001 * np.linalg.norm((baseline - merged.actual)[test_mask])


def test_yield_model_accuracy_on_held_out_systems(spark, data_dir):
    predictions = quality.pv_yield_model(spark, data_dir).toArrow()
    examples = run_sql(statements.inline_definitions(YIELD_EXAMPLES_SQL), data_dir)
    assert_same_rows(predictions.drop_columns("predicted"), examples)
    assert all(
        0 <= prediction <= 1 for prediction in predictions["predicted"].to_pylist()
    )
    assert_as_good_as_least_squares(
        predictions, examples, ["ss_id", "datetime_gmt"], ["irradiance"]
    )


def test_infill_model_accuracy_on_held_out_scans(spark, data_dir):
    predictions = images.channel_infill_model(spark, data_dir).toArrow()
    examples = run_sql(statements.inline_definitions(INFILL_EXAMPLES_SQL), data_dir)
    assert_same_rows(
        predictions.drop_columns("predicted"), examples.drop_columns(["a", "b", "c"])
    )
    assert_as_good_as_least_squares(
        predictions, examples, ["product_id", "y_idx", "x_idx"], ["a", "b", "c"]
    )


def test_held_out_scans_are_excluded_from_training(awkward):
    predictions = models.predict_channel(
        awkward["sat_lines"].where("product_id % 5 = 0")
    )
    assert [
        row.predicted for row in predictions.select("predicted").distinct().collect()
    ] == [None]


def test_fit_linear_handles_constant_and_collinear_features(spark):
    df = spark.range(20).selectExpr(
        "id AS a", "id * 2 AS b", "7 AS c", "3 * id + 1 AS label"
    )
    max_error = F.max(
        F.abs(models.fit_linear(df, ["a", "b", "c"], "label") - col("label"))
    )
    assert df.agg(max_error).first()[0] < 1e-9


def test_clusters_converge_and_are_no_worse_than_mean_hour_baseline(
    spark, larger_sample_dir
):
    medians = defaultdict(lambda: np.zeros(24))
    for row in run_sql(
        statements.inline_definitions(HOURLY_MEDIANS_SQL), larger_sample_dir
    ).to_pylist():
        medians[row["ss_id"]][row["hour"]] = row["median"]
    actual = quality.pv_profile_clusters(spark, larger_sample_dir).collect()
    expected = [
        (ss_id, list(profile / profile.sum()))
        for ss_id, profile in medians.items()
        if profile.sum() > 0
    ]
    assert_same_rows([row[:2] for row in actual], expected)

    profiles = np.array([row.profile for row in actual])
    labels = np.array([row.cluster for row in actual])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    baseline_clusters = np.array_split(
        profiles[np.argsort(profiles @ np.arange(24))], 4
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in baseline_clusters
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_clustering_fewer_profiles_than_clusters(table, count):
    profiles = table(
        "ss_id int, profile array<double>",
        *({"ss_id": n, "profile": list(np.eye(24)[n])} for n in range(count)),
    )
    assert (
        len(
            {row.cluster for row in models.cluster_profiles(profiles).collect()}
            & {0, 1, 2, 3}
        )
        == count
    )


def test_reporting_system_estimates_are_within_tolerance(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in query_shared_definition("dated_readings", data_dir):
        labels = {
            "day": f"{row['datetime_gmt']:%Y-%m-%d}",
            "month": f"{row['datetime_gmt']:%Y-%m}",
            "all": "all",
        }
        for grain_and_label in labels.items() if row["ss_id"] is not None else []:
            ids_by_group[row["period_mins"], *grain_and_label].append(row["ss_id"])
    actual = quality.pv_reporting_systems(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    assert all(
        row.n_systems == pytest.approx(len(set(ids_by_group[row[:3]])), rel=0.03)
        for row in actual
    )


def test_reporting_system_estimates_are_within_tolerance_at_high_cardinality(spark):
    readings = spark.range(600_000).selectExpr(
        "id % 300000 AS ss_id",
        "30 AS period_mins",
        "'2024-01-01 00:00:00' AS date",
        "1d AS energy_wh",
    )
    assert [
        row.n_systems for row in meters.estimate_reporting_systems(readings).collect()
    ] == [pytest.approx(300_000, rel=0.03)] * 3


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    values_by_channel = defaultdict(list)
    for pixel in query_shared_definition("image_pixels", data_dir):
        if pixel["value"] is not None and math.isfinite(pixel["value"]):
            values_by_channel[pixel["variable"]].append(pixel["value"])
    actual = images.channel_quantiles(spark, data_dir).collect()
    assert len(actual) == 12
    for variable, count, *estimates in actual:
        values = np.array(values_by_channel[variable])
        assert count == len(values)
        for quantile, estimate in zip((0.005, 0.5, 0.995), estimates):
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1
