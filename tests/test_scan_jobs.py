"""Tests for the satellite jobs: resuming after interruption, reports and stored metadata."""

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql.functions import lit

from skyframe.operators import imagery, projections, relational
from skyframe.plans import scan_archives
from skyframe.queries import statements
from skyframe.queries.satellite import archives, products
from skyframe.session import overriding
from skyframe.sources.tables import Tables
from tests.shuffles import shuffle_reads
from tests.support import (
    assert_same_rows,
    data_files,
    collect_rows,
    run_sql,
    query_shared_definition,
)

COLUMNS = [
    "collection_id",
    "scan_time",
    "variable",
    "y_idx",
    "product_id",
    "pixels",
    "partition_month",
]


def test_interrupted_job_resumes_without_duplicate_or_partial_scans(
    spark, awkward, tmp_path
):
    inputs = awkward["sat_products"], awkward["sat_lines"], tmp_path
    initial_archive = scan_archives.build_scan_archive(
        *inputs, collections=[1], months=[dt.date(2024, 3, 1)]
    ).archive
    assert collect_rows(initial_archive.partitions()) == [
        ("nonhrv", 1, dt.date(2024, 3, 1))
    ]
    existing_files = data_files(tmp_path)
    # Simulate a job that fails after staging data but before committing it.
    initial_archive.stage(
        initial_archive.read().limit(3).withColumn("collection_id", lit(4))
    )

    output = scan_archives.build_scan_archive(*inputs, channel_group=None)
    assert_same_rows(
        output.archive.read().select(COLUMNS),
        run_sql(statements.load_all()["stream_scan_ingest"], awkward.folder),
    )
    assert existing_files.items() <= data_files(tmp_path).items()

    all_products = query_shared_definition("products", awkward.folder)
    selected_products = query_shared_definition("chosen_products", awkward.folder)
    archived_ids = {
        line["product_id"]
        for line in query_shared_definition("normalised_lines", awkward.folder)
    }
    expected_skipped = [
        (product["product_id"], "rejected")
        for product in all_products
        if len(product["data_files"]) != 1
    ]
    expected_skipped += [
        (product["product_id"], "no_data")
        for product in selected_products
        if product["product_id"] not in archived_ids
    ]
    assert_same_rows(
        output.reports["left_out"].select("product_id", "reason"), expected_skipped
    )
    attributes_df = (
        scan_archives.open_attributes_archive(spark, tmp_path)
        .read()
        .filter("attr_key = 'end_time'")
    )
    assert_same_rows(
        attributes_df.select("product_id"),
        [(product_id,) for product_id in archived_ids],
    )

    existing_files = data_files(tmp_path)
    assert (
        not scan_archives.build_scan_archive(*inputs, channel_group=None, validate=True)
        .reports["quality"]
        .isEmpty()
    )
    assert data_files(tmp_path) == existing_files


def test_pixels_are_shuffled_once_and_resume_does_not_read_stored_lines(
    awkward, tmp_path, write_plans
):
    inputs = awkward["sat_products"], awkward["sat_lines"], tmp_path / "lines"
    archive = scan_archives.build_scan_archive(*inputs, collections=[1]).archive
    assert len(re.findall(r"\) Exchange\nInput .*\bpixels#", write_plans["lines"])) == 1
    for path in (
        path for folder in archive.folders() for path in data_files(folder.path)
    ):
        # Intentionally corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not Parquet")
    initial_folders = archive.folders()
    scan_archives.build_scan_archive(*inputs)
    assert (
        archive.within(collection_id=[1]).folders()
        == initial_folders
        != archive.folders()
    )


@pytest.mark.parametrize("plan_is_broadcast", [True, False])
@pytest.mark.parametrize("job", ["monthly", "append"])
def test_heavily_duplicated_line_does_not_skew_shuffle(
    spark, table, tmp_path, monkeypatch, job, plan_is_broadcast
):
    common_fields = {
        "collection_id": 1,
        "satellite": "iodc",
        "entries": ["a.nat"],
        "sensing_start": dt.datetime(2024, 3, 1),
    }
    scans = (
        {"product_id": n, "sensing_end": dt.datetime(2024, 3, 1 + n), **common_fields}
        for n in range(30)
    )
    spark.range(0, 9000, 1, 6).selectExpr("if(id % 3 = 0, 1, id) AS n").selectExpr(
        *(
            "n DIV 300 AS product_id",
            "'VIS006' AS variable",
            "int(n % 300) AS y_idx",
            "array(float(n)) AS pixels",
        ),
        *(
            "0D AS y",
            "0D AS x_first",
            "-1D AS x_step",
            "CAST(NULL AS timestamp_ntz) AS acq_time",
        ),
    ).write.parquet(f"{tmp_path}/lines")
    inputs = (
        table("sat_products", *scans),
        spark.read.parquet(f"{tmp_path}/lines"),
        tmp_path / "root",
    )
    if not plan_is_broadcast:
        monkeypatch.setattr(relational, "_BROADCAST_BYTES", 0)
    with (
        overriding(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        overriding(spark, "spark.sql.shuffle.partitions", "16"),
        shuffle_reads(spark, tmp_path / "log") as reads,
    ):
        if job == "monthly":
            archive = scan_archives.build_scan_archive(*inputs).archive
        else:
            archive = scan_archives.append_scans(*inputs, batch_no=1)
    assert (
        archive.read().count()
        == imagery.deduplicate_lines(archive.read()).count()
        == 6000
    )
    assert max(read.n_rows for read in reads) < 1500
    assert sum(read.n_rows for read in reads) < (7000 if plan_is_broadcast else 13_000)


def test_scans_are_cropped_to_area_bounding_box(spark, data_dir):
    reference_sql = """-- uses: located_pixels, normalised_lines
        WITH positions AS (
            SELECT *, longitude BETWEEN -16 AND 10 AND latitude BETWEEN 45 AND 62 AS inside
            FROM located_pixels JOIN sat_channels USING (variable) WHERE channel_group = 'nonhrv'
            QUALIFY row_number() OVER (PARTITION BY product_id, y_idx, x_idx ORDER BY ordinal, variable) = 1
        ), kept AS (
            SELECT product_id, channel_group, y_idx, x_idx, x, y FROM positions WINDOW scan AS (PARTITION BY product_id)
            QUALIFY y_idx BETWEEN min(y_idx) FILTER (inside) OVER scan AND max(y_idx) FILTER (inside) OVER scan
                AND x_idx BETWEEN min(x_idx) FILTER (inside) OVER scan AND max(x_idx) FILTER (inside) OVER scan)
        SELECT c.collection_id, c.scan_time, variable, y_idx, x_idx, product_id, pixels[x_idx + 1] AS value,
               x AS x_geostationary, kept.y AS y_geostationary, c.partition_month
        FROM kept JOIN chosen_products c USING (product_id) JOIN sat_channels USING (channel_group)
        LEFT JOIN normalised_lines USING (product_id, variable, y_idx)"""
    cube_df = archives.sat_area_archive(spark, data_dir)
    assert_same_rows(
        cube_df.drop("x_osgb", "y_osgb"),
        run_sql(statements.inline_definitions(reference_sql), data_dir),
    )

    coordinates_df = imagery.join_products(
        cube_df, Tables(spark, data_dir)["sat_products"], "sub_lon"
    ).selectExpr(
        "sub_lon",
        "x_geostationary AS x",
        "y_geostationary AS y",
        "array(x_osgb, y_osgb) AS stored",
    )
    reprojected_df = projections.with_national_grid(
        projections.with_lonlat(coordinates_df.distinct())
    )
    assert {
        row.stored == [row.x_osgb, row.y_osgb] for row in reprojected_df.collect()
    } == {True}


def test_rejects_unknown_area(awkward, tmp_path):
    with pytest.raises(ValueError, match="unknown area"):
        scan_archives.build_scan_archive(
            awkward["sat_products"], awkward["sat_lines"], tmp_path, area="Mars"
        )


def test_compaction_preserves_rows_and_reduces_file_count(spark, data_dir):
    report = archives.archive_compact(spark, data_dir).toArrow()
    reference_sql = """-- uses: products, image_lines
        SELECT satellite, partition_month, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
               sum(len(pixels))::BIGINT AS n_pixels, min(scan_time) AS first_time, max(scan_time) AS last_time
        FROM image_lines JOIN products USING (product_id) GROUP BY ALL"""
    assert_same_rows(
        report.drop_columns(["files_before", "files_after"]),
        run_sql(statements.inline_definitions(reference_sql), data_dir),
    )
    assert (
        set(report["files_after"].to_pylist()) == {1}
        and max(report["files_before"].to_pylist()) > 1
    )


def test_attribute_serialization_round_trips(spark, data_dir):
    serialized_by_id = {
        row.product_id: row
        for row in products.attrs_serialize(spark, data_dir).collect()
    }
    for product in query_shared_definition("products", data_dir):
        serialized = serialized_by_id.pop(product["product_id"])
        name, start, corrected, orbit = (
            product["attrs"].values() if product["attrs"] else [None] * 4
        )
        assert serialized.platform_name == name
        assert serialized.start_time == (
            start and start.replace(tzinfo=dt.timezone.utc).isoformat()
        )
        assert serialized.corrected == (None if corrected is None else str(corrected))
        expected_orbit = orbit and [
            (key, x if x is not None and math.isfinite(x) else None)
            for key, x in sorted(orbit.items())
        ]
        assert (
            serialized.orbital_parameters
            and list(json.loads(serialized.orbital_parameters).items())
        ) == expected_orbit
    assert not serialized_by_id
