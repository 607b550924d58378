"""Sequence packing with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

A histogram counts the partially filled windows at each fill level. Each document is assigned to the level that
minimises the sum of squared counts. This keeps a few windows open at every level, so most documents fill one exactly.

The algorithm is online: each task tokenizes and packs its own partition and emits a sequence as soon as it is full.
Tokens are never shuffled, and a task only buffers its open windows.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyframe.llm import arrays, token_ids
from skyframe.llm.rows import BATCH_BYTES, batch_slices, prepare_workers, text
from skyframe.llm.vocabulary import TokenizerFile
from skyframe.llm.words import byte_slices

_ID_BYTES = 4
_SEQUENCE_SCHEMA = """
    n_tokens bigint, token_ids binary,
    pieces array<struct<doc_id: bigint, doc_tokens: bigint, start: bigint, length: bigint, offset: bigint>>"""


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    top_up: bool = True,
    max_open_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids into sequences of at most ``window`` tokens.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens`` (excluding padding), ``token_ids`` as
    little-endian uint32 values, and ``pieces``. Each piece covers ``length`` tokens from position ``start`` of
    document ``doc_id``, which has ``doc_tokens`` tokens in total, and is located at ``offset`` in the sequence.
    Sequences are padded to ``window`` with ``pad_id``, unless ``n_tokens`` is a power of two.

    A document longer than a window is split into full windows, and the remainder is packed like any other document.
    Open windows are flushed when the task ends or their total capacity exceeds ``max_open_tokens``. With ``top_up``,
    the emptiest windows are redistributed to fill the others, so at most one is padded per flush. Without it,
    documents that fit in a window are never split.

    Null or empty text encodes to just ``end_id``, and long texts are not truncated. Ties between fill levels go to
    the highest level. Every row is packed, so ``doc_id`` may be null or duplicated. Other columns are ignored, and
    empty input produces no sequences. Rows are sorted by hash within each partition, so a task retried after an
    executor failure produces the same sequences.
    """
    if window < 1:
        raise ValueError("a window needs at least one token")
    spark = documents.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    tokenizer = spark.sparkContext.broadcast(TokenizerFile(tokenizer_path))
    end_bytes, pad_bytes = (
        token_id.to_bytes(_ID_BYTES, "little") for token_id in (end_id, pad_id)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = fill_windows(
            _encode_documents(batches, tokenizer.value, end_bytes),
            window,
            top_up,
            max_open_tokens // window,
        )
        for sequences in itertools.batched(
            packed, BATCH_BYTES // (_ID_BYTES * window) + 1
        ):
            yield pa.record_batch(_as_columns(sequences, window, pad_bytes), schema)

    prepare_workers(spark)
    texts = documents.select(col("doc_id").cast("long"), text().alias("text"))
    texts = (
        texts.withColumn("turn", xxhash64("doc_id", "text"))
        .sortWithinPartitions("turn")
        .drop("turn")
    )
    return texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


def to_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack`` into one row per piece, with its ``sequence_id`` and slice of ``token_ids``."""
    piece_tokens = substring(
        "token_ids",
        (_ID_BYTES * col("offset") + 1).cast("int"),
        _ID_BYTES * col("length"),
    )
    return sequences.select("sequence_id", inline("pieces"), "token_ids").withColumn(
        "token_ids", piece_tokens
    )


class Piece(NamedTuple):
    """A contiguous slice of ``length`` token ids from one document, stored as bytes."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: memoryview

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        make_piece = functools.partial(Piece, self.doc_id, self.doc_tokens)
        split_at = _ID_BYTES * length
        return make_piece(self.start, length, self.ids[:split_at]), make_piece(
            self.start + length, self.length - length, self.ids[split_at:]
        )


class OpenWindows:
    """Partially filled windows, indexed by fill level. ``counts[level]`` is the number with ``level`` tokens."""

    def __init__(self, window: int):
        self.window, self.n_open = window, 0
        self.counts = np.zeros(window + 1, np.int32)
        self._windows: defaultdict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimises the sum of squared counts.

        Level 0 means opening a new window. Removing a window from a level with count ``n`` changes the sum by
        ``1 - 2n``, and adding one changes it by ``2n + 1``. Empty and full windows are not counted.
        """
        source_counts = self.counts[: self.window - length + 1]
        target_counts = self.counts[length:]
        delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts + 1),
            np.iinfo(np.int32).max,
        )
        delta[0] = 2 * target_counts[0] + 1
        delta[-1] -= 1
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(piece.length)
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + piece.length == self.window:
            return pieces
        self._windows[level + piece.length].append(pieces)
        self.counts[level + piece.length] += 1
        self.n_open += 1
        return None

    def close(self) -> list[list[Piece]]:
        """Remove and return all open windows in descending order of fill level."""
        return [
            self._take(level)
            for level in np.repeat(np.arange(self.window + 1), self.counts)[
                ::-1
            ].tolist()
        ]

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def fill_windows(
    documents: Iterable[Piece], window: int, top_up: bool, most_open: int
) -> Iterator[list[Piece]]:
    """Pack documents into windows, yielding each sequence's pieces as soon as it is complete."""
    open_windows = OpenWindows(window)
    finalize = functools.partial(_top_up_windows, window=window) if top_up else iter
    for piece in documents:
        while piece.length > window:
            full_piece, piece = piece.split(window)
            yield [full_piece]
        # Copy the remainder so an open window does not keep a long document's entire buffer in memory.
        if completed := open_windows.place(
            piece._replace(ids=memoryview(bytes(piece.ids))) if piece.start else piece
        ):
            yield completed
        if open_windows.n_open > most_open:
            yield from finalize(open_windows.close())
    yield from finalize(open_windows.close())


def _top_up_windows(windows: list[list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Fill the first windows with pieces from the last ones, splitting at most one piece per filled window."""
    pending = deque(windows)
    while pending:
        pieces = pending.popleft()
        free_space = window - sum(piece.length for piece in pieces)
        while free_space and pending:
            piece = pending[-1].pop()
            if piece.length > free_space:
                piece, remainder = piece.split(free_space)
                pending[-1].append(remainder)
            elif not pending[-1]:
                pending.pop()
            pieces.append(piece)
            free_space -= piece.length
        yield pieces


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_bytes: bytes
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in batch_slices(batch["text"]):
            offsets, ids = token_ids.encode(tokenizer, batch["text"][row_slice])
            encoded_docs = byte_slices(ids, _ID_BYTES * offsets).to_pylist()
            for doc_id, token_bytes in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded_docs
            ):
                length = len(token_bytes) // _ID_BYTES + 1
                yield Piece(
                    doc_id, length, 0, length, memoryview(token_bytes + end_bytes)
                )


def _as_columns(
    sequences: tuple[list[Piece], ...], window: int, pad_bytes: bytes
) -> list:
    doc_ids, *numeric_fields, ids = zip(*itertools.chain.from_iterable(sequences))
    doc_tokens, starts, lengths = np.array(numeric_fields)
    bounds = arrays.lengths_to_offsets(list(map(len, sequences)))
    token_offsets = arrays.lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[bounds])
    padding = np.where(n_tokens & (n_tokens - 1), window - n_tokens, 0)
    token_bytes = [
        b"".join([*ids[start:end], pad_bytes * n_pad])
        for start, end, n_pad in zip(bounds, bounds[1:], padding)
    ]
    offsets = token_offsets[:-1] - np.repeat(
        token_offsets[bounds[:-1]], np.diff(bounds)
    )
    pieces = arrays.as_structs(
        doc_id=pa.array(doc_ids, pa.int64()),
        doc_tokens=doc_tokens,
        start=starts,
        length=lengths,
        offset=offsets,
    )
    return [n_tokens, token_bytes, arrays.as_lists(bounds, pieces)]
