"""Tests for backfilling missing readings into monthly meter archives and the underlying multiset difference."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, greatest, lit, spark_partition_id

from skyframe.cli import main
from skyframe.operators.differences import surplus
from skyframe.plans.meter_archives import (
    MONTHLY_LAYOUT,
    build_monthly_archive,
    append_missing_readings,
)
from skyframe.session import overriding
from skyframe.sources.archive import Archive
from skyframe.sources.tables import SCHEMAS
from tests.shuffles import shuffle_reads
from tests.support import assert_same_rows, at, data_files, collect_rows

JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)
ON_TIME_READINGS = [
    (1, "2024-01-09 00:00:00", 1.0),
    (1, "2024-01-09 00:30:00", float("nan")),
    (1, "2024-02-09 00:00:00", 2.0),
]
LATE_READINGS = [
    (1, "2024-01-09 00:00:00", 1.0),
    (1, "2024-02-01 11:30:00", 3.0),
    (1, "2024-02-09 00:00:00", 4.0),
]


@pytest.fixture
def readings(table):
    def make_readings(rows):
        common_fields = {"period_mins": 30, "received_at": at("2024-03-01")}
        return table(
            "pv_readings",
            *(
                {**dict(zip(("ss_id", "date", "energy_wh"), row)), **common_fields}
                for row in rows
            ),
        )

    return make_readings


@pytest.fixture
def owning(table):
    return lambda *system_ids: table(
        "pv_systems",
        *({"ss_id": ss_id, "owner_name": "Passiv"} for ss_id in system_ids),
    )


def count_energy_values(archive: Archive) -> Counter:
    return Counter(
        energy for (energy,) in collect_rows(archive.read().select("energy_wh"))
    )


def test_surplus_matches_multiset_difference(table):
    rng, values = random.Random(5), [None, *range(6)]
    incoming, existing = (
        [tuple(rng.choices(values, k=2)) for _ in range(150)] for _ in range(2)
    )
    # Add blocks with equal row counts: one differs in a value, one only in which column is null, and one matches.
    incoming, existing = incoming + [(7, 1), (8, None), (9, 9)], existing + [
        (7, 2),
        (None, 8),
        (9, 9),
    ]
    input_dfs = (
        table("a int, b int", *(dict(zip("ab", row)) for row in rows))
        for rows in (incoming, existing)
    )
    assert Counter(collect_rows(surplus(*input_dfs, [greatest("a", "b")]))) == Counter(
        incoming
    ) - Counter(existing)


def test_surplus_shuffles_only_differing_blocks_and_preaggregates_duplicates(
    spark, tmp_path
):
    existing_df = spark.range(0, 60_000, 1, 4)
    incoming_df = existing_df.union(
        spark.range(0, 30_000, 1, 4).select(lit(7).cast("long"))
    )
    with overriding(spark, "spark.sql.shuffle.partitions", "8"), shuffle_reads(
        spark, tmp_path / "log"
    ) as reads:
        result = collect_rows(
            surplus(incoming_df, existing_df, [expr("id DIV 500")]).select(
                "id", spark_partition_id()
            )
        )
    assert [value for value, _ in result] == [7] * 30_000
    assert (
        sum(read.n_rows for read in reads) < 2500
        and max(Counter(result).values()) < 15_000
    )


def test_catch_up_appends_missing_readings_and_preserves_existing_files(
    readings, owning, tmp_path
):
    other_readings = [
        (2, "2024-01-10 00:00:00", 5.0),
        (3, "2024-01-10 00:00:00", 6.0),
        (1, "2024-03-09 00:00:00", 7.0),
    ]
    build_monthly_archive(
        readings(ON_TIME_READINGS + other_readings[:2]), owning(1), tmp_path
    )
    files_before = data_files(tmp_path)
    feed_df = readings(
        [*ON_TIME_READINGS, *LATE_READINGS, *other_readings, (1, "junk", 8.0)]
    )
    output = append_missing_readings(feed_df, owning(1, 2), tmp_path)
    assert count_energy_values(output.archive) == Counter(
        [1.0, 1.0, None, 2.0, 3.0, 4.0, 5.0]
    )
    assert_same_rows(
        output.reports["caught_up"].select("partition_month", "row_count"),
        [(JANUARY, 3), (FEBRUARY, 1)],
    )
    files_after = data_files(tmp_path)
    assert files_before.items() < files_after.items()
    for replay_df in (feed_df, readings(LATE_READINGS), readings([])):
        assert (
            append_missing_readings(replay_df, owning(1, 2), tmp_path)
            .reports["caught_up"]
            .isEmpty()
        )
    assert data_files(tmp_path) == files_after


def test_failed_catch_up_adds_nothing_and_retry_updates_only_selected_month(
    readings, owning, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped on purpose")

    archive = build_monthly_archive(
        readings(ON_TIME_READINGS), owning(1), tmp_path
    ).archive
    with monkeypatch.context() as patched, pytest.raises(OSError, match="on purpose"):
        patched.setattr(Archive, "commit", fail_commit)
        append_missing_readings(
            readings(ON_TIME_READINGS + LATE_READINGS), owning(1), tmp_path
        )
    assert count_energy_values(archive) == Counter([1.0, None, 2.0])
    append_missing_readings(
        readings(ON_TIME_READINGS + LATE_READINGS),
        owning(1),
        tmp_path,
        periods=[30],
        months=[FEBRUARY],
    )
    assert count_energy_values(archive) == Counter([1.0, None, 2.0, 4.0])


def test_new_column_is_preserved_without_duplicating_existing_readings(
    table, readings, owning, tmp_path
):
    existing_df = readings(ON_TIME_READINGS[:1])
    build_monthly_archive(existing_df, owning(1), tmp_path)
    rows_with_voltage = (
        {**existing_df.first().asDict(), "voltage": voltage}
        for voltage in (230, 231, 232)
    )
    archive = append_missing_readings(
        table(f"{SCHEMAS['pv_readings']}, voltage int", *rows_with_voltage),
        owning(1),
        tmp_path,
    ).archive
    assert_same_rows(
        archive.read(extra_columns=True).select("voltage"), [(None,), (231,), (232,)]
    )


def test_catch_up_is_noop_on_empty_archive(readings, owning, tmp_path):
    assert (
        append_missing_readings(readings(LATE_READINGS), owning(1), tmp_path)
        .archive.read()
        .isEmpty()
    )


def test_incremental_cli_runs_match_full_build(spark, awkward, awkward_dir, tmp_path):
    readings_df = awkward["pv_readings"]
    systems_df = awkward["pv_systems"]
    build_monthly_archive(
        readings_df.filter("minute(received_at) < 20"),
        systems_df.filter("ss_id = 1"),
        tmp_path / "steps",
    )
    for command in ("meter-months --as-of 9999-12-31", "meter-catch-up"):
        assert (
            main(f"{command} --tables {awkward_dir} --root {tmp_path}/steps".split())
            == 0
        )
    expected_archive = build_monthly_archive(
        readings_df, systems_df, tmp_path / "once", as_of=at("9999-12-31")
    ).archive
    assert_same_rows(
        Archive(spark, tmp_path / "steps", MONTHLY_LAYOUT).read(),
        expected_archive.read(),
    )
