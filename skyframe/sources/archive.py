"""Partitioned Parquet archives with atomic writes.

Spark writes every batch to new folders, ``{root}/{column}={value}/.../write_id={number}-{random}``, and an empty
marker file in ``{root}/_commits/{number}`` then commits the batch. Readers skip uncommitted folders and
folders replaced by a later write. As a result, a failed or interrupted job has no visible effect, a job can read
the partitions it overwrites, and no directory renames are required. This module never deletes data:
``Archive.unused_folders`` lists what a retention job may remove. An archive supports one writer at a time.

Commit markers are looked up by number rather than listed, and a view lists only its own partitions, so the
cost of processing one month does not depend on the history of the others.
"""

from __future__ import annotations

import bisect
import copy
import itertools
import math
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    url_decode,
)
from pyspark.sql.types import StructType

from skyframe import storage
from skyframe.operators.relational import (
    create_local_table,
    look_up,
    get_latest_records,
    null_safe_anti_join,
)
from skyframe.session import overriding, parallelism, parallel_file_writes
from skyframe.sources.parquet_folders import write_partitions

_WRITE_ID_COLUMN = "write_id"
_COMMITS_DIR = "_commits"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class Layout:
    """Schema, partitioning, sort order and Parquet settings of an archive.

    Every file is sorted by ``sort_by``. With ``ranged``, rows are also range-partitioned across the files of a
    partition, at the cost of a sampling pass before the write. A higher ``zstd_level`` gains little on top of
    Parquet's own encodings, while level 9 triples the cost of writing each file. Set ``many_partitions`` if
    one write may touch thousands of partitions. On a mounted file system, such writes use
    ``parquet_folders``, which ignores all ``parquet_options`` except the row count limit per row group.
    """

    schema: str | StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    ranged: bool = False
    zstd_level: int = 1
    parquet_options: Mapping[str, str] = field(default_factory=dict)
    many_partitions: bool = False


@dataclass(frozen=True)
class PartitionFolder:
    """The folder that one write added to one partition. Partition values are stored as strings."""

    partition: tuple[str | None, ...]
    write_id: str
    path: str


class Archive:
    """A table with the given layout, stored under ``root`` on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.root = storage.HadoopPath(spark, root).qualified()
        if set(self.root) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read the root {self.root!r} as a glob pattern"
            )
        self.layout = layout
        self.schema = (
            StructType.fromDDL(layout.schema)
            if isinstance(layout.schema, str)
            else layout.schema
        )
        self._scope = [("*",) * len(layout.partition_by)]
        self._last_visible = math.inf

    # ---- Views: reads and writes scoped to a subset of partitions ----

    def within(self, **allowed: Iterable | None) -> Archive:
        """Return a view of the partitions matching the allowed values of each column. ``None`` matches any value."""
        column_globs = (
            (
                ["*"]
                if allowed.get(name) is None
                else list(map(_partition_glob, allowed[name]))
            )
            for name in self.layout.partition_by
        )
        return self._view(itertools.product(*column_globs))

    def around(self, df: DataFrame) -> Archive:
        """Return a view covering the partitions in ``df``. Only the partition values are collected to the driver."""
        if not any(
            "*" in partition for partition in self._scope
        ) or not self._has_commit(1):
            return self
        partitions_df = df.select(
            *(col(name).cast("string") for name in self.layout.partition_by)
        )
        return self._view(
            tuple(map(_partition_glob, row))
            for row in partitions_df.distinct().collect()
        )

    def as_of(self, commit_no: int) -> Archive:
        """Return a view for reading the snapshot at a commit (1-based). Replaced folders must still be retained."""
        view = self._view(self._scope)
        view._last_visible = commit_no
        return view

    def rewritten(self) -> Archive:
        """Return a view of the partitions that have been overwritten, without opening any files."""
        return self._view(
            {
                tuple(map(_partition_glob, folder.partition))
                for folder in self._replaced()
            }
        )

    def _view(self, scope: Iterable[tuple[str, ...]]) -> Archive:
        view = copy.copy(self)
        view._scope = list(scope)
        return view

    # ---- Folder and partition metadata ----

    def folders(self) -> list[PartitionFolder]:
        """Return the active folders: for each partition, those committed from its last overwrite onward."""
        active_by_partition: dict[tuple, list[PartitionFolder]] = {}
        for folder, mode, _ in self._committed():
            if mode == "replace":
                active_by_partition[folder.partition] = []
            active_by_partition.setdefault(folder.partition, []).append(folder)
        return [
            folder for folders in active_by_partition.values() for folder in folders
        ]

    def _committed(self) -> list[tuple[PartitionFolder, str, str]]:
        """Return every committed folder with its commit mode and label, oldest first."""
        folders = [
            folder
            for folder in self._list()
            if _number(folder.write_id) <= self._last_visible
        ]
        markers = self._markers({_number(folder.write_id) for folder in folders})
        commits = {write_id: (mode, label) for write_id, mode, label in markers}
        return [
            (folder, *commits[folder.write_id])
            for folder in folders
            if folder.write_id in commits
        ]

    def _replaced(self) -> list[PartitionFolder]:
        active_folders = set(self.folders())
        return [
            folder for folder, *_ in self._committed() if folder not in active_folders
        ]

    def unused_folders(self) -> list[PartitionFolder]:
        """Return the folders of replaced and uncommitted writes."""
        active_folders = set(self.as_of(self._last_number()).folders())
        return [folder for folder in self._list() if folder not in active_folders]

    def partitions(self, folders: Sequence[PartitionFolder] | None = None) -> DataFrame:
        """Return one row per stored partition, without opening any files."""
        partition_values = {
            folder.partition
            for folder in (self.folders() if folders is None else folders)
        }
        return self._typed(self.layout.partition_by, partition_values)

    def _typed(self, columns: Sequence[str], values: Iterable[tuple]) -> DataFrame:
        """Build a DataFrame from string values, casting each column to its type in the archive schema."""
        rows = (dict(zip(columns, row)) for row in values)
        strings_df = create_local_table(
            self.spark, rows, ", ".join(f"{name} string" for name in columns)
        )
        return strings_df.select(
            *(col(name).cast(self.schema[name].dataType) for name in columns)
        )

    # ---- Reading ----

    def read(
        self,
        folders: Sequence[PartitionFolder] | None = None,
        extra_columns: bool = False,
    ) -> DataFrame:
        """Read the archive using its declared schema. Filters on partition columns prune folders.

        With ``extra_columns``, append any other columns found in the files, filled with null where a file lacks them.
        """
        folders = self.folders() if folders is None else folders
        fields = list(self.schema)
        if extra_columns and folders:
            merged_schema = self._load(
                self.spark.read.format("parquet").option("mergeSchema", True), folders
            ).schema
            fields += [
                column
                for column in merged_schema
                if column.name not in (*self.schema.names, _WRITE_ID_COLUMN)
            ]
        schema = StructType(fields)
        if not folders:
            return create_local_table(self.spark, [], schema)
        return self._load(
            self.spark.read.format("parquet").schema(schema), folders
        ).select(*schema.names)

    def read_near(self, df: DataFrame, key: Sequence[str]) -> DataFrame | None:
        """Read the stored rows that could match ``df`` on ``key``, or return ``None`` if all its partitions are new.

        Files are sorted, so if the key includes the first sort column, a range filter skips most of a partition.
        """
        folders = self.around(df).folders()
        if not folders:
            return None
        sort_column = next(iter(self.layout.sort_by), None)
        if sort_column not in key:
            return self.read(folders)
        # Collect the bounds as strings so that the driver's time zone does not shift timestamps.
        bounds = df.agg(
            F.min(sort_column).cast("string"), F.max(sort_column).cast("string")
        ).first()
        low, high = (
            lit(bound).cast(self.schema[sort_column].dataType) for bound in bounds
        )
        return self.read(folders).filter(
            col(sort_column).between(low, high) | isnull(sort_column)
        )

    def read_with_files(
        self,
        folders: Sequence[PartitionFolder] | None = None,
        extra_columns: bool = False,
    ) -> DataFrame:
        """Like ``read``, but add the URI (``file``) and size (``file_bytes``) of each row's source file."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.read(folders).withColumns(
                {"file": lit(""), "file_bytes": lit(0).cast("bigint")}
            )
        file_columns = {
            "file": col("_metadata.file_path"),
            "file_bytes": col("_metadata.file_size"),
        }
        return self.read(folders, extra_columns).withColumns(file_columns)

    def read_history(self) -> DataFrame:
        """Read all rows ever committed, with their ``commit_no`` and a ``current`` flag."""
        active = self.folders()
        replaced = self._replaced()
        commit_no = (
            regexp_extract("file", rf"/{_WRITE_ID_COLUMN}=(\d+)-[^/]*/[^/]*$", 1)
            .try_cast("bigint")
            .alias("commit_no")
        )
        active_df, replaced_df = (
            self.read_with_files(folders).select(*self.schema.names, commit_no)
            for folders in (active, replaced)
        )
        return active_df.withColumn("current", lit(True)).union(
            replaced_df.withColumn("current", lit(False))
        )

    def files(self, folders: Sequence[PartitionFolder] | None = None) -> DataFrame:
        """List each data file's partition values, ``file`` and ``file_bytes``, without opening any files."""
        folders = self.folders() if folders is None else folders
        partition_cols = [
            col(name).cast(self.schema[name].dataType)
            for name in self.layout.partition_by
        ]
        if not folders:
            return self.read_with_files(folders).select(
                *partition_cols, "file", "file_bytes"
            )
        files_df = self._load(self.spark.read.format("binaryFile"), folders)
        return files_df.select(
            *partition_cols,
            col("path").alias("file"),
            col("length").alias("file_bytes"),
        )

    def summary(self, folders: Sequence[PartitionFolder] | None = None) -> DataFrame:
        """Compute each partition's ``row_count``, ``n_files``, ``n_bytes`` and ``path`` from its data files."""
        partition_uri = regexp_replace(
            F.min("file"), f"/{_WRITE_ID_COLUMN}=[^/]*/[^/]*$", ""
        )
        return (
            self.read_with_files(folders)
            .groupBy(*self.layout.partition_by, "file", "file_bytes")
            .agg(count("*").alias("row_count"))
            .groupBy(*self.layout.partition_by)
            .agg(
                F.sum("row_count").alias("row_count"),
                count("*").alias("n_files"),
                F.sum("file_bytes").alias("n_bytes"),
                url_decode(F.replace(partition_uri, lit("+"), lit("%2B"))).alias(
                    "path"
                ),
            )
        )

    # ---- Writing: each write method returns the folders it added ----

    def replace(self, df: DataFrame) -> list[PartitionFolder]:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        return self.commit(self.stage(self.arrange(df)), "replace")

    def replace_in_order(
        self, df: DataFrame, version_col: str
    ) -> list[PartitionFolder]:
        """Overwrite partitions once per value of the integer ``version_col``, in ascending order with nulls first.

        All versions are staged in one pass, then committed separately. Versions older than a partition's current
        version are skipped, so a job that stopped between two commits can be rerun without reverting a partition.
        """
        partition_cols = self.layout.partition_by
        target = self.around(df)
        if latest_labels := {
            folder.partition: label
            for folder, mode, label in target._committed()
            if mode == "replace"
        }:
            stored_versions = (
                (*partition, label)
                for partition, label in latest_labels.items()
                if label.lstrip("-").isdigit()
            )
            stored_versions_df = self._typed(
                [*partition_cols, version_col], stored_versions
            ).withColumnRenamed(version_col, "_held")
            is_same_or_newer = isnull("_held") | (col(version_col) >= col("_held"))
            df = (
                look_up(df, stored_versions_df, partition_cols, "left")
                .filter(is_same_or_newer)
                .drop("_held")
            )

        versions = [value for (value,) in df.select(version_col).distinct().collect()]
        versions.sort(key=lambda value: -math.inf if value is None else value)
        first_commit_no, suffix = self.new_write_id().split("-")
        version_by_write_id = {
            f"{commit_no:08d}-{suffix}": value
            for commit_no, value in enumerate(versions, int(first_commit_no))
        }
        write_id_rows = (
            {_WRITE_ID_COLUMN: write_id, version_col: value}
            for write_id, value in version_by_write_id.items()
        )
        df = look_up(
            df,
            create_local_table(
                self.spark,
                write_id_rows,
                f"{_WRITE_ID_COLUMN} string, {version_col} bigint",
            ),
            [version_col],
        )
        staging_archive = Archive(
            self.spark,
            self.root,
            replace(self.layout, partition_by=(*partition_cols, _WRITE_ID_COLUMN)),
        )
        self._write_partitions(staging_archive._sorted(staging_archive.arrange(df)))

        staged = target._list(f"*-{suffix}")
        for write_id, folders in itertools.groupby(
            staged, key=lambda folder: folder.write_id
        ):
            self.commit(list(folders), "replace", str(version_by_write_id[write_id]))
        return staged

    def append(self, df: DataFrame) -> list[PartitionFolder]:
        """Append rows without modifying existing files."""
        return self.commit(self.around(df).stage(self.arrange(df)), "append")

    def append_batch(self, df: DataFrame, batch_id: int) -> list[PartitionFolder]:
        """Append a streaming micro-batch, unless it is a replay of the last committed batch."""
        if any(
            label == str(batch_id) for *_, label in self._markers([self._last_number()])
        ):
            return []
        return self.commit(
            self.around(df).stage(self.arrange(df)), "append", str(batch_id)
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> list[PartitionFolder]:
        """Append only rows with new keys, making replays idempotent. A key must always map to the same partition."""
        target = self.around(df)
        existing_df = target.read_near(df, key)
        if existing_df is None:
            return target.append(df)
        new_df = null_safe_anti_join(df, existing_df, key)
        # For an unpartitioned archive, Spark would write a file even if the DataFrame is empty.
        return (
            target.append(new_df)
            if self.layout.partition_by or not new_df.isEmpty()
            else []
        )

    def add_absent(self, df: DataFrame) -> list[PartitionFolder]:
        """Write only the missing partitions. A partially written partition counts as missing."""
        folders = self.folders()
        return self.replace(
            null_safe_anti_join(df, self.partitions(folders), self.layout.partition_by)
            if folders
            else df
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], version_cols: Sequence[str] = ()
    ) -> list[PartitionFolder]:
        """Upsert rows by key, rewriting only the affected partitions.

        Keep the latest record by ``version_cols``. If omitted, ``df`` must be unique by key and takes precedence.
        """
        target = self.around(df)
        existing_df = target.read()
        df = df.select(*existing_df.columns)
        if not version_cols:
            return target.replace(
                null_safe_anti_join(existing_df, df, key).unionByName(df)
            )
        key = list(dict.fromkeys([*key, *self.layout.partition_by]))
        return target.replace(
            get_latest_records(existing_df.unionByName(df), key, version_cols)
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition for writing, splitting large partitions across tasks and coalescing small ones."""
        sort_cols = [*self.layout.partition_by, *self.layout.sort_by]
        if self.layout.ranged:
            # Break ties by input partition ID so that even duplicate rows are distributed across tasks.
            return (
                df.withColumn("_task", spark_partition_id())
                .repartitionByRange(*sort_cols, "_task")
                .drop("_task")
            )
        return (
            df.hint("rebalance", *self.layout.partition_by)
            if self.layout.partition_by
            else df
        )

    def new_write_id(self) -> str:
        """Generate a write ID that sorts after all committed write IDs."""
        return f"{self._last_number() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def stage(
        self, df: DataFrame, write_id: str | None = None
    ) -> list[PartitionFolder]:
        """Write all columns of ``df`` without repartitioning. The data is invisible to readers until ``commit``."""
        write_id = write_id or self.new_write_id()
        df = self._sorted(df)
        if self.layout.many_partitions and self.root.startswith("file:"):
            self._write_mounted(df, write_id)
        elif self.layout.partition_by:
            self._write_partitions(df.withColumn(_WRITE_ID_COLUMN, lit(write_id)))
        else:
            self._writer(df).parquet(
                storage.join(self.root, f"{_WRITE_ID_COLUMN}={write_id}")
            )
        return self._list(write_id)

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = [*self.layout.partition_by, *self.layout.sort_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": self.layout.zstd_level,
        }
        return df.write.options(
            **options
            | storage.NO_SUCCESS_FILE_OPTIONS
            | dict(self.layout.parquet_options)
        )

    def _write_partitions(self, df: DataFrame) -> None:
        with parallel_file_writes(self.spark):
            self._writer(df).mode("append").partitionBy(
                *self.layout.partition_by, _WRITE_ID_COLUMN
            ).parquet(self.root)

    def _write_mounted(self, df: DataFrame, write_id: str) -> None:
        root = self.root
        partition_cols = self.layout.partition_by
        row_group_limit = (
            int(self.layout.parquet_options.get("parquet.block.row.count.limit", 0))
            or None
        )

        def build_folder_path(values: Sequence[str]) -> str:
            return storage.join(
                root,
                *map(
                    "=".join,
                    zip(
                        [*partition_cols, _WRITE_ID_COLUMN],
                        [*map(_format_partition_value, values), write_id],
                    ),
                ),
            )

        with parallel_file_writes(self.spark):
            write_partitions(
                df,
                partition_cols,
                build_folder_path,
                self.layout.zstd_level,
                row_group_limit,
            )

    def commit(
        self, staged: list[PartitionFolder], mode: str, label: str = "done"
    ) -> list[PartitionFolder]:
        """Commit one staged write by creating its marker. ``mode`` is either ``replace`` or ``append``."""
        if staged:
            write_id = staged[0].write_id
            marker_path = storage.join(
                self.root,
                _COMMITS_DIR,
                str(_number(write_id)),
                f"{write_id}.{mode}.{label}",
            )
            storage.HadoopPath(self.spark, marker_path).create()
        return staged

    def _has_commit(self, commit_no: int) -> bool:
        return storage.HadoopPath(
            self.spark, storage.join(self.root, _COMMITS_DIR, str(commit_no))
        ).exists()

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search, relying on commits being consecutive from 1."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._has_commit(n),
            )
            - 1
        )

    def _markers(self, numbers: Iterable[int]) -> list[list[str]]:
        """Return the write ID, mode and label for each of the given commit numbers."""
        return [
            path.rsplit("/", 1)[1].split(".")
            for path in self._glob(f"{_COMMITS_DIR}/{n}/[0-9]*" for n in numbers)
        ]

    def _list(self, write_id: str = "*") -> list[PartitionFolder]:
        columns = [*self.layout.partition_by, _WRITE_ID_COLUMN]
        patterns = (
            "/".join(map("=".join, zip(columns, [*partition, write_id])))
            for partition in self._scope
        )
        folders = []
        for path in self._glob(patterns):
            *values, folder_write_id = (
                unquote(part.split("=", 1)[1])
                for part in path.split("/")[-len(columns) :]
            )
            folders.append(
                PartitionFolder(
                    tuple(
                        None if value == _NULL_PARTITION else value for value in values
                    ),
                    folder_write_id,
                    path,
                )
            )
        return sorted(folders, key=lambda folder: folder.write_id)

    def _glob(self, patterns: Iterable[str]) -> list[str]:
        """Return the paths under the root that match any of the patterns.

        Hadoop resolves each alternative containing a slash separately, without listing intermediate folders.
        """
        alternatives = ",".join(patterns)
        if not alternatives:
            return []
        return sorted(
            set(
                storage.HadoopPath(
                    self.spark, storage.join(self.root, f"{{{alternatives}}}")
                ).matches()
            )
        )

    def _load(
        self, reader: DataFrameReader, folders: Sequence[PartitionFolder]
    ) -> DataFrame:
        # By default, Spark runs one task per folder for large listings and infers partition column types.
        n_tasks = str(parallelism(self.spark))
        with (
            overriding(
                self.spark,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism",
                n_tasks,
            ),
            overriding(
                self.spark,
                "spark.sql.sources.partitionColumnTypeInference.enabled",
                "false",
            ),
        ):
            return reader.option("basePath", self.root).load(
                [folder.path for folder in folders]
            )


def _number(write_id: str) -> int:
    return int(write_id.split("-")[0])


def _format_partition_value(value: object) -> str:
    """Format a partition value the way Spark does in folder names."""
    if value is None or value == "":
        return _NULL_PARTITION
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def _partition_glob(value: object) -> str:
    """Return a glob pattern that matches a partition value in a folder name."""
    return re.sub("[,}]", "?", _format_partition_value(value))
