"""A compact shuffle for per-word records, using about ten bytes per record.

One Spark row per record would take twice the disk space and many times the CPU. Instead, records (tuples of integers)
with the same destination are packed into a single row, called a block, and Spark shuffles and sorts the blocks.

The bucket count scales with the corpus to keep bucket size constant. To stop blocks from shrinking as it grows, each
task buffers records until it can fill its blocks, and hashes them into a bounded number of coarse partitions, called
lanes. If there are more buckets than lanes, the receiving task splits each lane into buckets with a local sort,
avoiding a second shuffle.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyframe.llm.arrays import mix64, lengths_to_offsets, run_offsets
from skyframe.llm.rows import batch_slices, prepare_workers
from skyframe.llm.words import byte_slices, to_utf8_buffer
from skyframe.session import overriding
from skyframe.workspace import materialize

# ``widths`` holds one byte per column, giving the byte width of that column's values in ``records``.
_PACKED_BLOCK_SCHEMA = "bucket int, widths bigint, records binary"
_TEXT_BYTES_PER_BUCKET = 4 << 20
_LEAST_BUCKETS, _MOST_LANES = 64, 1 << 14
_RECORDS_PER_BLOCK = 64
_SHUFFLE_SETTINGS = (
    # Delete shuffle files as soon as the result is safely stored.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # A retried task may see rows in a different order and pack different blocks. If so, rerun all their readers too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


class ShuffleBatch(NamedTuple):
    """Records to shuffle, as up to six equal-length ``columns``. Records with the same ``route`` key share a bucket."""

    route: np.ndarray
    columns: Sequence[np.ndarray]


# An iterator over a bucket's record batches. Each batch has shape (n_columns, n_records).
Bucket = Iterator[np.ndarray]


@dataclass(frozen=True)
class ShuffleLayout:
    """The number of ``lanes`` (coarse partitions) in a shuffle and the number of buckets in each."""

    lanes: int
    buckets_per_lane: int

    @classmethod
    def for_text(cls, n_bytes: int) -> ShuffleLayout:
        n_buckets = max(_LEAST_BUCKETS, n_bytes // _TEXT_BYTES_PER_BUCKET)
        return cls(min(n_buckets, _MOST_LANES), -(-n_buckets // _MOST_LANES))

    def to_lanes(self, batches: Iterable[ShuffleBatch]) -> Iterator[pa.RecordBatch]:
        """Pack records into blocks by lane, appending a bucket index column if lanes hold multiple buckets."""

        def assign_lanes(
            shuffle_keys: np.ndarray, columns: Sequence[np.ndarray]
        ) -> ShuffleBatch:
            quotient, lane = np.divmod(mix64(shuffle_keys), np.uint64(self.lanes))
            bucket_columns = (
                [quotient % np.uint64(self.buckets_per_lane)]
                if self.buckets_per_lane > 1
                else []
            )
            return ShuffleBatch(lane, [*columns, *bucket_columns])

        return _build_blocks(itertools.starmap(assign_lanes, batches), self.lanes)

    def to_buckets(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repack per-lane blocks into per-bucket blocks. The input must be sorted by lane."""
        for lane, batches in _group_by_bucket(blocks):
            keyed_batches = (
                ShuffleBatch(records[-1], records[:-1]) for records in batches
            )
            yield from _build_blocks(
                keyed_batches, self.buckets_per_lane, first=lane * self.buckets_per_lane
            )


@dataclass(frozen=True)
class Exchange:
    """A pending shuffle of packed records into buckets."""

    parcels: DataFrame
    routing: ShuffleLayout

    @classmethod
    def send(
        cls,
        texts: DataFrame,
        n_bytes: int,
        map_fn: Callable[[pa.RecordBatch], Iterable[ShuffleBatch]],
    ) -> Exchange:
        """Apply ``map_fn`` to each batch slice and shuffle its output. ``n_bytes`` is the ``text`` column's size."""
        layout = ShuffleLayout.for_text(n_bytes)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in batch_slices(batch["text"])
            )
            yield from layout.to_lanes(
                output for chunk in chunks for output in map_fn(chunk)
            )

        prepare_workers(texts.sparkSession)
        return cls(texts.mapInArrow(process_partition, _PACKED_BLOCK_SCHEMA), layout)

    def forward(
        self, bucket_fn: Callable[[Bucket], Iterable[ShuffleBatch]]
    ) -> Exchange:
        """Apply ``bucket_fn`` to each bucket and shuffle its output."""
        layout = self.routing

        def process_partition(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from layout.to_lanes(
                output
                for _, batches in _group_by_bucket(blocks)
                for output in bucket_fn(batches)
            )

        return Exchange(
            self._delivered().mapInArrow(process_partition, _PACKED_BLOCK_SCHEMA),
            layout,
        )

    def receive(
        self, bucket_fn: Callable[[Bucket], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``bucket_fn`` to each bucket and return its output as a DataFrame."""

        def process_partition(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, batches in _group_by_bucket(blocks):
                yield from bucket_fn(batches)

        return self._delivered().mapInArrow(process_partition, schema)

    def _delivered(self) -> DataFrame:
        shuffled_df = self.parcels.repartition("bucket").sortWithinPartitions("bucket")
        if self.routing.buckets_per_lane == 1:
            return shuffled_df
        return shuffled_df.mapInArrow(
            self.routing.to_buckets, _PACKED_BLOCK_SCHEMA
        ).sortWithinPartitions("bucket")


def materialize_and_cleanup(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize the result of one or more exchanges to shared storage and delete their shuffle files."""
    with ExitStack() as stack:
        for config_key in _SHUFFLE_SETTINGS:
            stack.enter_context(overriding(df.sparkSession, config_key, "true"))
        return store(df)


def coalesce_batches(batches: Bucket, size: int) -> Bucket:
    """Concatenate batches until each has at least ``size`` records. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered >= size:
            yield _concat_batches(buffer)
            n_buffered = 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[np.ndarray]) -> np.ndarray:
    combined = np.concatenate(batches, axis=1)
    batches.clear()
    return combined


def _build_blocks(
    batches: Iterable[ShuffleBatch], n_targets: int, first: int = 0
) -> Iterator[pa.RecordBatch]:
    """Pack batches into blocks, mapping ``route`` values in ``[0, n_targets)`` to bucket ids starting at ``first``.

    Batches are buffered separately by which columns need 64 bits, so a few wide values do not widen every record.
    """
    buffers, counts = defaultdict(list), Counter()

    def flush(width_key: tuple) -> pa.RecordBatch:
        del counts[width_key]
        targets, *columns = map(np.concatenate, zip(*buffers.pop(width_key)))
        return _pack(targets, columns, first)

    for route, columns in batches:
        if len(route):
            downcast_columns = [*map(_downcast_unsigned, (route, *columns))]
            width_key = tuple(column.itemsize == 8 for column in downcast_columns)
            buffers[width_key].append(downcast_columns)
            counts[width_key] += len(route)
            if counts[width_key] >= n_targets * _RECORDS_PER_BLOCK:
                yield flush(width_key)
    yield from map(flush, list(buffers))


def _downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest unsigned dtype that preserves their bits."""
    column = (
        column.view(np.uint64)
        if column.dtype == np.int64
        else column.astype(np.uint64, copy=False)
    )
    return column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)


def _pack(
    targets: np.ndarray, columns: Sequence[np.ndarray], first: int
) -> pa.RecordBatch:
    """Pack records into one block per target, splitting each column into byte planes for better compression."""
    order = np.argsort(targets, kind="stable")
    offsets = run_offsets(targets[order])
    widths = []
    planes = []
    for column in columns:
        widths.append((int(column.max(initial=1)).bit_length() + 7) // 8)
        column_bytes = column[order].view(np.uint8)
        planes += [
            byte_slices(column_bytes[k :: column.itemsize].copy(), offsets)
            for k in range(widths[-1])
        ]
    return pa.record_batch(
        {
            "bucket": first + targets[order[offsets[:-1]]].astype(np.int32),
            "widths": np.full(
                len(offsets) - 1, int.from_bytes(bytes(widths), "little")
            ),
            "records": pc.binary_join_element_wise(
                *planes, pa.scalar(b"", pa.large_binary())
            ).cast(pa.binary()),
        }
    )


def _unpack(blocks: pa.RecordBatch) -> Bucket:
    width_codes = blocks["widths"].to_numpy()
    for width_code in np.unique(width_codes).tolist():
        widths = width_code.to_bytes(8, "little").rstrip(b"\0")
        (data, offsets), n_planes = to_utf8_buffer(
            blocks["records"].filter(width_codes == width_code)
        ), sum(widths)
        segments = byte_slices(
            data, lengths_to_offsets(np.repeat(np.diff(offsets) // n_planes, n_planes))
        )
        by_plane = segments.take(
            np.arange(len(segments)).reshape(-1, n_planes).T.ravel()
        )
        planes = iter(
            np.frombuffer(by_plane.buffers()[2], np.uint8, len(data)).reshape(
                n_planes, -1
            )
        )
        records = np.zeros((len(widths), len(data) // n_planes, 8), np.uint8)
        for column, width in enumerate(widths):
            for k in range(width):
                records[column, :, k] = next(planes)
        yield records.view("<i8")[:, :, 0]


def _group_by_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Bucket]]:
    """Yield each bucket's id and unpacked records. The input must be sorted by bucket."""
    runs = (
        batch[start:end]
        for batch in blocks
        for start, end in itertools.pairwise(
            run_offsets(batch["bucket"].to_numpy()).tolist()
        )
    )
    for bucket_id, bucket_runs in itertools.groupby(
        runs, key=lambda run: run["bucket"][0].as_py()
    ):
        yield bucket_id, (records for run in bucket_runs for records in _unpack(run))
