"""Working space on the cluster's shared storage, the folder named by ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so that losing an executor never loses them.
"""

from __future__ import annotations

import io
import statistics
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skyframe import storage
from skyframe.session import parallelism

_FEW_FILES_PER_TASK = 4
_SMALL_FILE_BYTES = 256 << 10
_PROBED_FILES = 32

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Requires a checkpoint directory except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyframe-"))
        folder = sc.getCheckpointDir()
    return storage.join(folder, "skyframe")


def make_unique_location(spark: SparkSession, prefix: str) -> str:
    """Generate a unique location in the shared directory."""
    return storage.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex[:16]}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table on shared storage and read it back, truncating the lineage.

    This also gives Spark accurate size statistics. A later join broadcasts the table if it is below the
    broadcast threshold, avoiding a shuffle of the other side, and shuffles both sides otherwise.
    """
    return _materialize_via_table(
        rows.sparkSession, rows, make_unique_location(rows.sparkSession, "table")
    )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary directory on shared storage and deletes it on exit."""
    return storage.HadoopPath(spark, get_shared_folder(spark)).temporary_child()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of ``materialize`` that accepts Parquet write options. Its tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda rows, **options: _materialize_via_table(
            spark, rows, storage.join(folder, uuid.uuid4().hex), **options
        )


def compact_small_files(
    rows: DataFrame, materialize_fn: Callable[..., DataFrame], **options
) -> DataFrame:
    """Compact ``rows`` with ``materialize_fn`` if it is backed by many small files; otherwise return it unchanged.

    Intended for data that is read repeatedly, since opening a small file costs more than reading it.
    The median file size is estimated from a sample of the input files.
    """
    spark = rows.sparkSession
    files = rows._jdf.inputFiles()
    if len(files) <= _FEW_FILES_PER_TASK * parallelism(spark):
        return rows
    sampled_files = (
        unquote(files[index])
        for index in range(0, len(files), len(files) // _PROBED_FILES + 1)
    )
    if (
        statistics.median(
            storage.HadoopPath(spark, file).size() for file in sampled_files
        )
        > _SMALL_FILE_BYTES
    ):
        return rows
    return materialize_fn(rows.coalesce(parallelism(spark)), **options)


def _materialize_via_table(
    spark: SparkSession, rows: DataFrame, folder: str, **options
) -> DataFrame:
    rows.write.options(**storage.NO_SUCCESS_FILE_OPTIONS, **options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = storage.HadoopPath(
            spark, make_unique_location(spark, "package") + ".zip"
        )
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri())
        _contexts_with_package.add(spark.sparkContext)
