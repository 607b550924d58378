"""Tests for archive guarantees: writes are atomic and affect only their target partitions."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, lit

from skyframe import storage
from skyframe.plans.compaction import compact
from skyframe.sources.archive import Archive, Layout
from skyframe.sources.reports import Reports
from tests.support import assert_same_rows, data_files

LAYOUT = Layout("part string, key int, version int", ("part",), ("key",))


@pytest.fixture
def rows(table):
    return lambda *values: table(
        LAYOUT.schema, *(dict(zip(("part", "key", "version"), row)) for row in values)
    )


@pytest.fixture
def archive(spark, tmp_path, rows):
    seeded_archive = Archive(spark, tmp_path / "an archive", LAYOUT)
    seeded_archive.replace(rows(("a", 1, 1), ("a", 2, 1), ("b", 3, 1)))
    return seeded_archive


def test_missing_archive_reads_as_empty(spark, tmp_path):
    missing_archive = Archive(spark, tmp_path / "absent", LAYOUT)
    assert missing_archive.read().columns == ["part", "key", "version"]
    assert all(
        table.isEmpty()
        for table in (
            missing_archive.read(),
            missing_archive.summary(),
            missing_archive.files(),
            missing_archive.partitions(),
        )
    )


def test_rejects_root_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        Archive(spark, tmp_path / "runs[2024]", LAYOUT)


def test_replace_overwrites_only_target_partitions(archive, rows):
    files_before = data_files(archive.root)
    archive.replace(rows(("a", 9, 2)))
    assert_same_rows(archive.read(), [("a", 9, 2), ("b", 3, 1)])
    assert files_before.items() <= data_files(archive.root).items()
    assert [folder.partition for folder in archive.unused_folders()] == [("a",)]


def test_failed_write_raises_and_preserves_existing_rows(spark, archive):
    failing_df = spark.range(8).selectExpr(
        "'a' AS part", "int(id) AS key", "if(id < 7, 2, raise_error('stop')) AS version"
    )
    with pytest.raises(Exception, match="stop"):
        archive.replace(failing_df)
    assert_same_rows(archive.read(), [("a", 1, 1), ("a", 2, 1), ("b", 3, 1)])


def test_uncommitted_partition_is_invisible_and_rebuilt(archive, rows):
    archive.stage(rows(("c", 4, 0), ("a", 4, 0)))
    assert archive.read().count() == 3
    added_folders = archive.add_absent(rows(("a", 5, 2), ("c", 5, 2)))
    assert [folder.partition for folder in added_folders] == [("c",)]
    assert_same_rows(
        archive.read(), [("a", 1, 1), ("a", 2, 1), ("b", 3, 1), ("c", 5, 2)]
    )


def test_corrupt_partition_raises_and_is_not_rebuilt(archive, rows):
    for path in data_files(archive.root):
        # Deliberately corrupt the data file.
        path.write_bytes(b"not Parquet")
    assert archive.add_absent(rows(("a", 5, 2))) == []
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.read().collect()


def test_upsert_keeps_latest_version_and_is_idempotent(archive, rows):
    for _ in range(2):
        written_folders = archive.upsert(
            rows(("a", 1, 0), ("a", 2, 5), ("a", 7, None)), ["key"], ["version"]
        )
        assert [folder.partition for folder in written_folders] == [("a",)]
        assert_same_rows(
            archive.read(), [("a", 1, 1), ("a", 2, 5), ("a", 7, None), ("b", 3, 1)]
        )


def test_append_new_round_trips_special_partition_values_and_is_idempotent(
    spark, tmp_path, rows
):
    edge_case_rows = [
        (part, 1, 1) for part in (None, "007", "a/b=c", "50% + x", "*{?}", "a,b")
    ]
    archive = Archive(spark, tmp_path, LAYOUT)
    archive.append_new(rows(*edge_case_rows), ["part", "key"])
    assert archive.append_new(rows(*edge_case_rows), ["part", "key"]) == []
    assert_same_rows(archive.read(), edge_case_rows)
    assert_same_rows(
        archive.files().select("part"), [row[:1] for row in edge_case_rows]
    )


def test_many_partitions_mode_writes_same_folders_and_rows_without_checksum_files(
    spark, tmp_path, rows
):
    edge_case_rows = [
        (part, key, None)
        for part in (None, "007", "a/b=c", "50% + x", "*{?}", "a,b")
        for key in (3, 1, 2)
    ]
    layout = replace(
        LAYOUT,
        many_partitions=True,
        parquet_options={"parquet.block.row.count.limit": "2"},
    )
    default_archive = Archive(spark, tmp_path / "few", LAYOUT)
    many_partitions_archive = Archive(spark, tmp_path / "so many", layout)
    for archive in (default_archive, many_partitions_archive):
        archive.replace(rows(*edge_case_rows))
    assert_same_rows(many_partitions_archive.read(), edge_case_rows)
    assert [
        folder.path.split("/")[-2] for folder in many_partitions_archive.folders()
    ] == [f.path.split("/")[-2] for f in default_archive.folders()]
    files = [pq.ParquetFile(path) for path in (tmp_path / "so many").glob("part=*/*/*")]
    assert [
        (file.num_row_groups, file.read()["key"].to_pylist()) for file in files
    ] == [(2, [1, 2, 3])] * 6


def test_failed_write_in_many_partitions_mode_leaves_no_data_files(spark, tmp_path):
    archive = Archive(spark, tmp_path, replace(LAYOUT, many_partitions=True))
    columns = (
        "string(id) AS part",
        "1 AS key",
        "if(id < 7, 2, raise_error('stop')) AS version",
    )
    with pytest.raises(Exception, match="stop"):
        archive.stage(spark.range(8).selectExpr(*columns))
    assert not data_files(tmp_path) and archive.folders() == []


def test_single_partition_operations_do_not_list_unrelated_history(
    archive, rows, monkeypatch
):
    for commit_no in range(2, 501):
        for path in (
            f"part=b/write_id={commit_no:08}-old/_",
            f"_commits/{commit_no}/{commit_no:08}-old.append.done",
        ):
            storage.write_bytes(storage.join(archive.root, path), b"")
    original_matches = storage.HadoopPath.matches
    listed_paths = []

    def record_matches(path):
        listed_paths.extend(matched_paths := original_matches(path))
        return matched_paths

    monkeypatch.setattr(storage.HadoopPath, "matches", record_matches)
    (written_folder,) = archive.append_new(rows(("a", 1, 9), ("a", 4, 9)), ["key"])
    assert written_folder.write_id.startswith("00000501-")
    assert_same_rows(
        archive.within(part=["a"]).read(), [("a", 1, 1), ("a", 2, 1), ("a", 4, 9)]
    )
    assert len(listed_paths) < 10 and not any(
        "-old" in path or "part=b" in path for path in listed_paths
    )


def test_streaming_quarantine_keeps_duplicate_rows_but_skips_replayed_batches(
    spark, tmp_path, rows
):
    reports = Reports(spark, tmp_path)
    for batch_id in (0, 1, 1, 2):
        reports.quarantine_batch("set_aside", rows(("a", 1, 1)), batch_id)
    assert reports["set_aside"].count() == 3


def test_preserves_columns_not_in_schema(archive, rows):
    archive.append(rows(("b", 4, 1)).withColumn("note", lit("kept")))
    assert_same_rows(
        archive.read(extra_columns=True).filter("part = 'b'"),
        [("b", 3, 1, None), ("b", 4, 1, "kept")],
    )


def test_summary_statistics_match_data_files(archive):
    summary = archive.summary().filter("part = 'a'").first()
    sizes = [path.stat().st_size for path in data_files(summary.path)]
    assert (summary.row_count, summary.n_files, summary.n_bytes) == (
        2,
        len(sizes),
        sum(sizes),
    )
    assert summary.path == f"{archive.root}/part=a"


def test_reports_are_overwritten_and_quarantined_rows_accumulate(spark, tmp_path, rows):
    reports = Reports(spark, tmp_path)
    for batch in ([(None, 1, 1)] * 2, [(None, 1, 1), ("b", 2, 1)], []):
        reports.write("report", rows(*batch))
        reports.quarantine("set_aside", rows(*batch))
    assert reports["report"].isEmpty()
    assert_same_rows(reports["set_aside"], [(None, 1, 1), (None, 1, 1), ("b", 2, 1)])
    assert reports.names() == ["report", "set_aside"]


@pytest.fixture
def fragmented(spark, tmp_path, rows):
    seeded_archive = Archive(
        spark,
        tmp_path / "fragmented",
        replace(LAYOUT, partition_by=("part", "version")),
    )
    seeded_archive.append(
        rows(*(("a", key, key // 10) for key in range(120)), ("b", 0, 0))
    )
    return seeded_archive


def test_compaction_merges_files_in_order_and_is_idempotent(
    spark, tmp_path, fragmented, rows
):
    target = Archive(spark, tmp_path / "compact", LAYOUT)
    source_files = data_files(fragmented.root)
    target.stage(rows(("a", 0, 0)))
    compact(
        fragmented,
        target,
        file_bytes=4 * max(path.stat().st_size for path in source_files),
    )
    assert_same_rows(target.read(), fragmented.read())
    keys_per_file = (
        target.read_with_files()
        .filter("part = 'a'")
        .groupBy("file")
        .agg(collect_list("key"))
        .collect()
    )
    assert len(keys_per_file) == 3 and sum(
        sorted(keys for _, keys in keys_per_file), []
    ) == list(range(120))

    compacted_files = data_files(target.root)
    compact(fragmented, target)
    assert (data_files(fragmented.root), data_files(target.root)) == (
        source_files,
        compacted_files,
    )


def test_compaction_commits_nothing_on_row_mismatch(spark, tmp_path, fragmented):
    class LossyArchive(Archive):
        def stage(self, rows):
            return super().stage(rows.filter("key != 5"))

    target = LossyArchive(spark, tmp_path / "compact", LAYOUT)
    with pytest.raises(RuntimeError, match="differ"):
        compact(fragmented, target)
    assert target.folders() == []
