"""Substring deduplication: remove every passage that has already appeared earlier in the corpus.

1. Compute a Rabin-Karp hash for every window of words. Duplicates within a batch are resolved map-side, so a
   passage that makes up a third of the corpus still sends only one record per batch to its bucket.
2. Group the windows by hash. Every occurrence of a hash after the earliest is a duplicate.
3. Group the duplicates by document, merge them into maximal intervals and remove those from the text.

One hash selects a window's bucket and a second, 64-bit hash identifies it within the bucket. Bucket size is
constant, so a given window's collision probability is about 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from skyframe.llm import arrays, exchange
from skyframe.llm.exchange import Bucket, Exchange, ShuffleBatch
from skyframe.llm.rows import KeyedDocuments, add_computed_columns, text
from skyframe.llm.words import SECOND_BASE, Words, string_slices
from skyframe.operators.relational import never_broadcast

_INTERVALS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MAX_ID = np.iinfo(np.int64).max
# Sentinel fingerprint for a window that is already known to be a duplicate.
_SETTLED = 0
_RECORDS_AT_ONCE = 2 << 20


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by ``doc_id``,
    then by start position. Duplicates are detected on the original input, not on the text left after removal.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal half-open intervals of zero-based word indices) and
    ``kept_text``, in which each remaining word keeps its trailing whitespace.

    A null text has no words and an empty ``kept_text``. Texts shorter than a window are kept whole, and long texts
    are not truncated. Rows with the same id and text count as one document and get the same result. Null ids sort
    last, and ties between different texts with the same id are broken by hash. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = KeyedDocuments.of(documents)
    duplicates = Exchange.send(
        keyed_docs.texts(), keyed_docs.n_bytes, partial(_hash_windows, window=window)
    ).forward(_find_duplicates)
    intervals_df = duplicates.receive(
        partial(_merge_intervals, window=window),
        f"key bigint, removed {_INTERVALS_SCHEMA}",
    )
    # The intervals grow with the corpus, so always use a shuffle join, after cleaning up the earlier shuffles.
    joined_df = keyed_docs.attach(
        never_broadcast(exchange.materialize_and_cleanup(intervals_df))
    )
    joined_df = joined_df.withColumn(
        "removed", coalesce("removed", array().cast(_INTERVALS_SCHEMA))
    )
    return add_computed_columns(
        joined_df,
        "n_words bigint, n_removed bigint, kept_text string",
        _remove_intervals,
        text(),
        col("removed"),
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> Iterator[ShuffleBatch]:
    """Emit ``(fingerprint, doc_id, tiebreaker, start)`` per window. ``doc_id ^ tiebreaker`` is the document key."""
    words = Words(batch["text"])
    starts = words.window_starts(window)
    doc_idx = words.owner[starts]
    doc_ids = batch["doc_id"].fill_null(_MAX_ID).to_numpy()
    tiebreakers = doc_ids ^ batch["key"].to_numpy()
    fingerprints = words.rabin_karp(starts, window)
    fingerprints[fingerprints == _SETTLED] += 1
    records = np.stack(
        [
            fingerprints,
            doc_ids[doc_idx],
            tiebreakers[doc_idx],
            starts - words.offsets[doc_idx],
        ]
    )
    is_duplicate = _duplicate_mask(records)
    shuffle_keys = words.rabin_karp(starts, window, SECOND_BASE)
    records[0, is_duplicate], shuffle_keys[is_duplicate] = (
        _SETTLED,
        records[1, is_duplicate] ^ records[2, is_duplicate],
    )
    for mask in (is_duplicate, ~is_duplicate):
        yield ShuffleBatch(shuffle_keys[mask], records.compress(mask, axis=1))


def _duplicate_mask(records: np.ndarray) -> np.ndarray:
    """Flag known duplicates and windows positioned after the earliest occurrence of their fingerprint."""
    is_duplicate = records[0] == _SETTLED
    order = np.flatnonzero(~is_duplicate)
    order = order[np.argsort(records[0, order])]
    order = order[arrays.equals_neighbour(records[0, order])]
    order = order[np.lexsort(records[::-1, order])]
    runs = arrays.run_offsets(records[0, order])
    earliest = np.repeat(order[runs[:-1]], np.diff(runs))
    is_duplicate[order] = (records[1:, order] != records[1:, earliest]).any(axis=0)
    return is_duplicate


def _find_duplicates(batches: Bucket) -> Iterator[ShuffleBatch]:
    """Emit ``(key, start)`` per duplicate. Only the earliest occurrences stay in memory, so hot keys are streamed."""
    earliest = np.zeros((4, 0), np.int64)
    for records in exchange.coalesce_batches(batches, _RECORDS_AT_ONCE):
        records = np.concatenate([earliest, records], axis=1)
        is_duplicate = _duplicate_mask(records)
        earliest = records.compress(~is_duplicate, axis=1)
        _, doc_ids, tiebreakers, starts = records.compress(is_duplicate, axis=1)
        yield ShuffleBatch(doc_ids ^ tiebreakers, [doc_ids ^ tiebreakers, starts])


def _merge_intervals(batches: Bucket, window: int) -> Iterator[pa.RecordBatch]:
    records = np.concatenate(list(batches), axis=1)
    keys, starts, ends = arrays.merge_windows(
        *records[:, np.lexsort(records[::-1])], window
    )
    offsets = arrays.run_offsets(keys)
    removed = arrays.as_lists(offsets, arrays.as_structs(start=starts, end=ends))
    yield pa.record_batch({"key": keys[offsets[:-1]], "removed": removed})


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> dict:
    words = Words(texts)
    offsets, intervals = arrays.from_lists(removed)
    doc_idx, (start_word, end_word) = arrays.row_indices(offsets), (
        field.to_numpy() for field in intervals.flatten()
    )
    text_ends = words.text_offsets[1:] - 1
    remove_starts = words.starts[words.offsets[doc_idx] + start_word]
    remove_ends = np.minimum(
        np.append(words.starts, len(words.data))[words.offsets[doc_idx] + end_word],
        text_ends[doc_idx],
    )
    keep_starts = np.sort(np.append(words.text_offsets[:-1], remove_ends))
    keep_ends = np.sort(np.append(remove_starts, text_ends))
    kept_data = b"".join(
        words.data[start:stop]
        for start, stop in zip(keep_starts.tolist(), keep_ends.tolist())
    )
    kept_lengths = (
        np.diff(words.text_offsets)
        - 1
        - arrays.row_sums(remove_ends - remove_starts, offsets)
    )
    return {
        "n_words": words.counts,
        "n_removed": arrays.row_sums(end_word - start_word, offsets),
        "kept_text": string_slices(kept_data, arrays.lengths_to_offsets(kept_lengths)),
    }
