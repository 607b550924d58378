"""Tests for workspace locations and cleanup, storage writes, and session helpers."""

import os
from types import SimpleNamespace

import pytest

from skyframe import storage, workspace
from skyframe.session import run_concurrently, overriding


def make_stub_cluster_session(settings: dict):
    """Return a minimal stub of a cluster SparkSession for resolving the shared folder."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_cluster_checkpoint_dir():
    assert (
        workspace.get_shared_folder(
            make_stub_cluster_session({"spark.checkpoint.dir": "hdfs://a/b/"})
        )
        == "hdfs://a/b/skyframe"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_cluster_session({}))


def test_scratch_removes_only_its_own_tables(spark):
    materialized_df = workspace.materialize(spark.range(3))
    with workspace.scratch(spark) as materialize_temp:
        files = materialize_temp(spark.range(3)).inputFiles()
    assert files and not any(map(storage.file_size, files))
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "name",
    ["../../etc/x", "https://host/a/../../../x", "/abs/x", "a/" + "long" * 60, "nul\0"],
)
def test_untrusted_names_resolve_within_root(tmp_path, name):
    location = storage.below(str(tmp_path), name)
    storage.write_bytes(location, b"content")
    assert os.path.realpath(location).startswith(f"{tmp_path}/")


def test_failed_write_leaves_no_file(tmp_path):
    with pytest.raises(TypeError):
        storage.write_bytes(f"{tmp_path}/file", None)
    assert list(tmp_path.iterdir()) == []


def test_overlapping_overrides_restore_original_config(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    first_override = overriding(spark, key, "7")
    second_override = overriding(spark, key, "7")
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original_value


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
