"""Write thousands of Parquet partition directories on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum file it creates,
which takes far longer than writing a small partition. Tasks avoid this overhead by writing their files with Arrow.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyframe import storage
from skyframe.operators.relational import map_partitions_with_log


def write_partitions(
    df: DataFrame,
    partition_by: Sequence[str],
    get_partition_path: Callable[[Sequence[str]], str],
    zstd_level: int,
    row_group_size: int | None,
) -> None:
    """Write one file per task and partition key. Rows must already be sorted by ``partition_by`` within each task.

    ``get_partition_path`` maps the partition values, as strings with nulls left empty, to a directory. Row groups
    have at most ``row_group_size`` rows. Files keep hidden temporary names until all tasks finish, so output from
    failed or duplicate task attempts is never read.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        options = {
            "compression": "zstd",
            "compression_level": zstd_level,
            "write_page_checksum": True,
        }
        for partition_values, group in itertools.groupby(
            _split_batches_by_key(batches, partition_by), key=lambda item: item[0]
        ):
            (filesystem, path), (_, first_batch) = storage.resolve(
                get_partition_path(partition_values)
            ), next(group)
            filesystem.create_dir(path)
            temp_path = f"{path}/.{uuid.uuid4().hex}{storage.PARTIAL_FILE_SUFFIX}"
            with pq.ParquetWriter(
                temp_path, first_batch.schema, filesystem, store_schema=False, **options
            ) as writer:
                for batch in itertools.chain(
                    [first_batch], (batch for _, batch in group)
                ):
                    writer.write_batch(batch, row_group_size)
            yield {
                "location": storage.join(
                    get_partition_path(partition_values), posixpath.basename(temp_path)
                )
            }

    string_keys = {
        name: coalesce(col(name).cast("string"), lit("")) for name in partition_by
    }
    staged_files = map_partitions_with_log(
        df.withColumns(string_keys), "location string", write_batches
    ).collect()
    for file_index, (location,) in enumerate(staged_files):
        filesystem, temp_path = storage.resolve(location)
        filesystem.move(
            temp_path,
            f"{posixpath.dirname(temp_path)}/part-{file_index:08d}-{uuid.uuid4().hex}.zstd.parquet",
        )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Split batches wherever the key changes, yielding each slice's key values and non-key columns."""
    for batch in batches:
        run_ends = {
            end
            for name in key_columns
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        data_batch = batch.drop_columns(list(key_columns))
        for start, end in itertools.pairwise([0, *sorted(run_ends)]):
            yield [
                batch[name][start].as_py() for name in key_columns
            ], data_batch.slice(start, end - start)
