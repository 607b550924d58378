"""Compact the small files that repeated appends leave in an archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64

from skyframe.operators.relational import null_safe_anti_join
from skyframe.session import parallelism
from skyframe.sources.archive import Archive
from skyframe.workspace import scratch

TARGET_FILE_BYTES = 256 << 20


def compact(
    source: Archive, target: Archive, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Copy ``source`` into ``target`` as files of about ``file_bytes``, in the target's sort order.

    Adjacent small files are bin-packed, so a partition's file count never increases, and large partitions
    are split across tasks. The source is not modified. The output is committed only after its row counts and
    checksums match the source, and a rerun skips partitions that already match.
    """
    if source.root == target.root:
        raise ValueError("compaction writes to a new location")
    partition_cols = list(target.layout.partition_by)
    first_sort_col = target.layout.sort_by[0]
    rows = source.read_with_files(extra_columns=True)
    columns = [name for name in rows.columns if name not in ("file", "file_bytes")]

    def compute_target_checksums(folders: Sequence) -> DataFrame:
        target_rows = target.read(folders, extra_columns=True).unionByName(
            rows.limit(0), allowMissingColumns=True
        )
        return target_rows.groupBy(*partition_cols).agg(*_checksum_aggregates(columns))

    with scratch(source.spark) as materialize:
        file_aggs = [
            F.min(first_sort_col).alias("first"),
            *_checksum_aggregates(columns),
        ]
        file_stats = materialize(
            rows.groupBy(*partition_cols, "file", "file_bytes").agg(*file_aggs)
        )
        expected = file_stats.groupBy(*partition_cols).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "checksum"))
        )
        if target.folders():
            expected = materialize(
                null_safe_anti_join(
                    expected,
                    compute_target_checksums(target.folders()),
                    expected.columns,
                )
            )
        cumulative_bytes = F.sum("file_bytes").over(
            Window.partitionBy(*partition_cols).orderBy("first", "file")
        )
        bin_id = floor((cumulative_bytes - col("file_bytes")) / file_bytes)
        # Assign a partition's bins to consecutive tasks. Hash collisions would merge some bins into one file.
        n_tasks = (
            parallelism(source.spark)
            + (file_stats.agg(F.sum("file_bytes")).first()[0] or 0) // file_bytes
        )
        task_id = (
            pmod(F.hash(lit(0), *partition_cols) + bin_id, lit(n_tasks))
            .cast("int")
            .alias("_task")
        )
        assignments = materialize(
            file_stats.join(expected, partition_cols, "left_semi").select(
                "file", *partition_cols, task_id
            )
        )
        repartitioned = rows.join(
            assignments, ["file", *partition_cols]
        ).repartitionById(n_tasks, "_task")
        staged = target.stage(repartitioned.select(*columns))
        if not null_safe_anti_join(
            expected, compute_target_checksums(staged), expected.columns
        ).isEmpty():
            raise RuntimeError(
                f"the compacted rows differ from those of {source.root}; nothing was committed"
            )
        target.commit(staged, "replace")


def _checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return row count and checksum aggregates that are independent of row order and file layout."""
    return [
        count("*").alias("n_rows"),
        F.sum(xxhash64(*columns).cast("decimal(20, 0)")).alias("checksum"),
    ]
