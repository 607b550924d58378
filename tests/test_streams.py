"""Tests that streaming output matches batch output regardless of micro-batch boundaries, restarts and replays."""

import pytest

from skyframe.queries import statements
from skyframe.queries.satellite import products
from skyframe.session import overriding
from skyframe.sources.archive import Archive
from skyframe.sources.tables import Tables
from skyframe.streaming import meters, scans
from tests import brute_force
from tests.shuffles import shuffle_reads
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    read_rows,
    run_sql,
    query_shared_definition,
    write_rows,
)


@pytest.fixture
def run_in_parts(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in two batches with a restart in between. The second fails after a commit and is replayed."""
    original_commit = Archive.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped on purpose")

    def run(table_name: str, start_stream, order=None):
        rows = read_rows(awkward_dir, table_name)
        landing = Tables(spark, str(tmp_path))
        rows = sorted(rows, key=order, reverse=True) if order else rows
        write_rows(
            tmp_path / f"{table_name}.parquet" / "1.parquet",
            table_name,
            rows[: len(rows) // 2],
        )
        start_stream(landing.stream(table_name), tmp_path / "live").finished()
        write_rows(
            tmp_path / f"{table_name}.parquet" / "2.parquet",
            table_name,
            rows[len(rows) // 2 :],
        )
        with (
            monkeypatch.context() as patch,
            pytest.raises(Exception, match="stopped on purpose"),
        ):
            patch.setattr(Archive, "commit", commit_then_fail)
            start_stream(landing.stream(table_name), tmp_path / "live").finished()
        return start_stream(landing.stream(table_name), tmp_path / "live").finished()

    return run


def assert_matches_reference_sql(df, query_name: str, data_dir: str) -> None:
    expected = run_sql(statements.load_all()[query_name], data_dir)
    assert_same_rows(df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("name", "source", "start"),
    [
        ("stream_pv_slot_totals", "pv_readings", meters.total_slots),
        ("stream_image_quality", "sat_lines", scans.watch_quality),
    ],
)
def test_streaming_aggregations_match_batch(
    run_in_parts, awkward_dir, name, source, start
):
    assert_matches_reference_sql(run_in_parts(source, start), name, awkward_dir)


def test_streaming_line_ingest_matches_batch(run_in_parts, awkward):
    stored_df = run_in_parts(
        "sat_lines",
        lambda lines_df, root: scans.ingest_lines(
            lines_df, awkward["sat_products"], root
        ),
    )
    assert_matches_reference_sql(stored_df, "stream_scan_ingest", awkward.folder)


def test_backfills_lines_that_arrive_before_their_product(awkward, tmp_path):
    products_df = awkward["sat_products"]
    scans.ingest_lines(
        awkward.stream("sat_lines"),
        lambda: products_df.filter("collection_id > 1"),
        tmp_path,
    ).finished()
    assert_matches_reference_sql(
        scans.backfill_lines(products_df, tmp_path).read(),
        "stream_scan_ingest",
        awkward.folder,
    )


def test_scan_keeps_original_product_when_preferred_product_arrives_later(
    spark, table, tmp_path
):
    line = {
        "variable": "HRV",
        "y": 0.0,
        "x_first": 0.0,
        "x_step": -1.0,
        "pixels": [1.0],
    }
    scan = {
        "collection_id": 1,
        "satellite": "iodc",
        "entries": ["a.nat"],
        "sensing_end": at("2024-03-05 06:00"),
    }

    def ingest_batch(
        batch_name: str, product_ids: list[int], line_keys: list[tuple[int, int]]
    ):
        rows = [
            {**line, "product_id": product_id, "y_idx": y_idx}
            for product_id, y_idx in line_keys
        ]
        write_rows(
            tmp_path / "sat_lines.parquet" / f"{batch_name}.parquet", "sat_lines", rows
        )
        products_df = table(
            "sat_products",
            *(
                {**scan, "product_id": n, "sensing_start": at("2024-03-05")}
                for n in product_ids
            ),
        )
        stream_df = Tables(spark, str(tmp_path)).stream("sat_lines")
        return scans.ingest_lines(stream_df, products_df, tmp_path / "live").finished()

    ingest_batch("first", [11], [(11, 0)])
    stored_df = ingest_batch("second", [10, 11], [(10, 0), (10, 1), (10, 2), (11, 1)])
    assert_same_rows(stored_df.select("product_id", "y_idx"), [(11, 0), (11, 1)])


def test_micro_batch_shuffle_size_is_independent_of_catalogue_size(spark, tmp_path):
    # Products 10 and 11 belong to the same scan, and 10 is selected. Product -1 is not in the catalogue.
    line = {
        "variable": "HRV",
        "y_idx": 0,
        "y": 0.0,
        "x_first": 0.0,
        "x_step": -1.0,
        "pixels": [1.0],
    }
    write_rows(
        tmp_path / "sat_lines.parquet",
        "sat_lines",
        [{**line, "product_id": n} for n in (-1, 11, 20, 10**9)],
    )
    shuffle_row_counts = []
    for size in (100, 50_000):
        spark.range(0, size, 1, 1).selectExpr(
            *(
                "id AS product_id",
                "id DIV 2 AS collection_id",
                "'iodc' AS satellite",
                "array('a.nat') AS entries",
            ),
            *(
                f"TIMESTAMP_NTZ '2024-03-05 06:00:00' AS sensing_{bound}"
                for bound in ("start", "end")
            ),
        ).write.parquet(f"{tmp_path}/products-{size}")
        inputs = Tables(spark, str(tmp_path)).stream("sat_lines"), spark.read.parquet(
            f"{tmp_path}/products-{size}"
        )
        with (
            overriding(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            shuffle_reads(spark, tmp_path / f"log-{size}") as reads,
        ):
            stored_df = scans.ingest_lines(
                *inputs, tmp_path / f"live-{size}"
            ).finished()
        assert_same_rows(stored_df.select("product_id"), [(20,)])
        shuffle_row_counts.append(sum(read.n_rows for read in reads))
    assert shuffle_row_counts[0] == shuffle_row_counts[1] < 200


def test_late_reading_reprocesses_only_its_day_partition(spark, tmp_path):
    def ingest_batch(batch_no: int, *days: int):
        rows = [
            {
                "ss_id": batch_no,
                "period_mins": 30,
                "date": f"2024-03-0{n} 00:00:00",
                "energy_wh": 1,
            }
            for n in days
        ]
        write_rows(
            tmp_path / "pv_readings.parquet" / f"{batch_no}.parquet",
            "pv_readings",
            rows,
        )
        return meters.total_slots(
            Tables(spark, str(tmp_path)).stream("pv_readings"), tmp_path / "live"
        ).finished()

    ingest_batch(1, 1, 2, 3)
    # Corrupt the day partition between the late reading and the new one to verify that it is never read.
    (partition_file,) = data_files(tmp_path / "live/_readings/day=2024-03-02")
    partition_file.write_bytes(b"not Parquet")
    assert_same_rows(
        ingest_batch(2, 1, 4).selectExpr("day(slot_start)", "n_systems"),
        [(1, 2), (2, 1), (3, 1), (4, 1)],
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_streaming_meter_archive_matches_batch(run_in_parts, awkward, by_day):
    def start_stream(responses_df, root):
        return meters.archive_responses(
            responses_df, awkward["pv_systems"], root, by_day=by_day
        )

    stored_df = run_in_parts("pv_responses", start_stream).drop(
        "received_at", "record_no", "day"
    )
    assert_same_rows(stored_df, brute_force.stream_pv_archive(awkward.folder))


def assert_each_scan_once(emitted, data_dir: str) -> None:
    catalogue_keys = {
        (row["collection_id"], row["scan_time"], row["product_id"])
        for row in query_shared_definition("products", data_dir)
    }
    emitted = [tuple(row[:3]) for row in emitted.collect()]
    assert set(emitted) <= catalogue_keys
    assert sorted(row[:2] for row in emitted) == sorted(
        {row[:2] for row in catalogue_keys}
    )


def test_backfills_scans_dropped_by_watermark(run_in_parts, awkward, tmp_path):
    streamed_df = run_in_parts(
        "sat_products",
        scans.emit_scans,
        order=lambda product: (product["product_id"] % 4 > 0, product["sensing_end"]),
    )
    backfilled_df = scans.backfill_scans(
        awkward["sat_products"], tmp_path / "live"
    ).read()
    assert streamed_df.count() < backfilled_df.count()
    assert_each_scan_once(backfilled_df, awkward.folder)


def test_streaming_deduplication_emits_each_scan_once(spark, sample_dir):
    assert_each_scan_once(products.stream_scan_dedup(spark, sample_dir), sample_dir)
