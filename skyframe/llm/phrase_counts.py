"""Exact counts of frequent word n-grams, without materializing the rare ones as strings.

1. Texts are normalised and stored once, as single-language segments of a few megabytes.
2. Each n-gram gets a Rabin-Karp fingerprint from polynomial prefix hashes. Within a segment, occurrences with the same
   fingerprint and words are pre-aggregated into one record: the fingerprint, a count and a pointer to one occurrence.
3. Records are shuffled by fingerprint, and those with a frequent fingerprint are joined back to their segments.
4. Each pointer is resolved to its phrase in the segment text, and the counts are summed by phrase.

Hash collisions can only cause false positives, which the final aggregation removes, so counts are exact for any
fingerprint width. Pre-aggregation limits skew: even the most common word emits only one record per segment.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from skyframe.llm import arrays, exchange
from skyframe.llm.exchange import Bucket, Exchange, ShuffleBatch
from skyframe.llm.rows import prepare_workers, text
from skyframe.llm.words import NON_SPACE, Words, byte_slices, byte_mask, string_slices
from skyframe.operators.relational import never_broadcast
from skyframe.workspace import materialize, scratch

UNKNOWN_LANGUAGE = "und"

_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_PHRASE_DELIMITERS),
)
# Flush thresholds: the target size of a single-language segment, and a task's buffer limit across all languages.
_SEGMENT_BYTES, _HELD_BYTES = 6 << 20, 32 << 20
_RECORDS_AT_ONCE = 2 << 20
# By default Parquet only checks its buffer size every 100 rows, which is too infrequent for large rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary": False,
}


def count_phrases(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    fingerprint_bits: int = 24,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames, both grouped by ``lang``: the ``count`` of each ``phrase`` of up to ``max_words`` words
    that occurs at least ``min_count`` times, and the total word count ``n``.

    ASCII letters are lowercased. Text is split into clauses on line breaks and ``.,;:!?``, then into words on spaces
    and tabs. Phrases never span clauses, their words are joined by one space, and overlapping occurrences all count.
    ``fingerprint_bits`` is the number of hash bits shuffled in addition to those that select the bucket. It affects
    performance but never the result.

    A null language maps to ``und``. Null and empty texts have no words, and long texts are not truncated. Rows are
    not deduplicated. Only ``lang`` and ``text`` are read, and empty input produces two empty DataFrames.
    """
    if min(max_words, min_count) < 1 or not 0 <= fingerprint_bits < 64:
        raise ValueError(
            "phrases need a word and an occurrence, and fingerprints fewer than 64 bits"
        )
    spark = documents.sparkSession
    prepare_workers(spark)
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text().alias("text"))
    segments = texts.mapInArrow(
        partial(_build_segments, size=_SEGMENT_BYTES),
        "lang string, text binary, n_words bigint",
    )
    metadata_cols = {
        "segment": monotonically_increasing_id(),
        "n_bytes": F.length("text"),
    }
    with scratch(spark) as checkpoint:
        segments = checkpoint(
            segments.withColumns(metadata_cols), **_LARGE_ROW_PARQUET_OPTIONS
        )
        n_bytes = segments.agg(F.sum("n_bytes")).first()[0] or 0
        salted = segments.select("segment", xxhash64("lang").alias("salt"), "text")
        pointers = (
            Exchange.send(
                salted,
                n_bytes,
                partial(_fingerprints, max_words=max_words, bits=fingerprint_bits),
            )
            .forward(partial(_filter_frequent_fingerprints, min_count=min_count))
            .receive(_group_by_segment, "segment bigint, gaps binary, counts binary")
        )
        pointers = exchange.materialize_and_cleanup(
            pointers, partial(checkpoint, **_LARGE_ROW_PARQUET_OPTIONS)
        )
        joined = segments.select("segment", "lang", "text").join(
            never_broadcast(pointers), "segment"
        )
        phrases = joined.mapInArrow(
            partial(_read_phrases, max_words=max_words),
            "lang string, phrase string, n bigint",
        )
        counts = (
            phrases.groupBy("lang", "phrase")
            .agg(F.sum("n").alias("count"))
            .filter(col("count") >= min_count)
        )
        return exchange.materialize_and_cleanup(counts), materialize(
            segments.groupBy("lang").agg(F.sum("n_words").alias("n"))
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate whole texts into single-language segments, with one clause per line and single-spaced words."""
    buffers: defaultdict[str, bytearray] = defaultdict(bytearray)
    buffered_bytes = 0

    def flush(lang: str) -> pa.RecordBatch:
        nonlocal buffered_bytes
        buffered_bytes -= len(buffers[lang])
        content = re.sub(
            b"  +", b" ", bytes(buffers.pop(lang)).translate(_NORMALISATION_TABLE)
        )
        in_word = byte_mask(content, NON_SPACE)
        return pa.record_batch(
            {
                "lang": [lang],
                "text": [content],
                "n_words": [np.sum(in_word[:-1] > in_word[1:])],
            }
        )

    for batch in batches:
        for lang, content in zip(
            batch["lang"].to_pylist(),
            batch["text"].cast(pa.binary()).fill_null(b"").to_pylist(),
        ):
            buffers[lang] += content + b"\n"
            buffered_bytes += len(content) + 1
            if len(buffers[lang]) >= size:
                yield flush(lang)
            elif buffered_bytes >= _HELD_BYTES:
                yield from map(flush, list(buffers))
    yield from map(flush, list(buffers))


def _fingerprints(
    segments: pa.RecordBatch, max_words: int, bits: int
) -> Iterator[ShuffleBatch]:
    """Yield ``(fingerprint, segment, pointer, count)`` records. A pointer encodes a phrase's word offset and length."""
    for row, (segment, salt) in enumerate(
        zip(segments["segment"].to_pylist(), segments["salt"].to_pylist())
    ):
        words = Words(segments["text"][row : row + 1])
        (
            word_ids,
            starts,
        ) = words.spellings().dictionary_encode().indices.to_numpy(), np.arange(
            len(words.starts)
        )
        delimiters = np.frombuffer(words.data, np.uint8)[words.ends]
        has_next_word = (delimiters == ord(" ")) & (
            np.append(words.starts[1:], -1)[: len(delimiters)] == words.ends + 1
        )
        for length in range(1, max_words + 1):
            fingerprints = words.rabin_karp(starts, length) ^ salt
            order = np.argsort(fingerprints)
            sorted_starts = starts[order]
            runs = arrays.run_offsets(
                *(word_ids[shift:][sorted_starts] for shift in range(length))
            )
            shuffle_keys = fingerprints[order[runs[:-1]]]
            pointers = sorted_starts[runs[:-1]] * max_words + length - 1
            yield ShuffleBatch(
                shuffle_keys,
                [
                    shuffle_keys & ((1 << bits) - 1),
                    np.full(len(shuffle_keys), segment),
                    pointers,
                    np.diff(runs),
                ],
            )
            starts = starts[has_next_word[starts + length - 1]]


def _filter_frequent_fingerprints(
    batches: Bucket, min_count: int
) -> Iterator[ShuffleBatch]:
    """Yield ``(segment, pointer, count)`` records, buffering each only until its fingerprint reaches ``min_count``."""
    frequent = np.zeros(0, np.int64)
    pending = np.zeros((4, 0), np.int64)
    for records in exchange.coalesce_batches(batches, _RECORDS_AT_ONCE):
        records = np.concatenate([pending, records], axis=1)
        fingerprints, group_ids = np.unique(records[0], return_inverse=True)
        is_frequent = (np.bincount(group_ids, records[3]) >= min_count) | np.isin(
            fingerprints, frequent
        )
        frequent = np.union1d(frequent, fingerprints[is_frequent])
        pending = records.compress(~is_frequent[group_ids], axis=1)
        records = records[1:].compress(is_frequent[group_ids], axis=1)
        yield ShuffleBatch(records[0], records)


def _group_by_segment(batches: Bucket) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, with its sorted, delta-encoded pointers and their counts packed as uint32."""
    records = np.concatenate(list(batches), axis=1)
    segments, pointers, counts = records[:, np.lexsort(records[1::-1])]
    runs, deltas = arrays.run_offsets(segments), np.diff(pointers, prepend=0)
    deltas[runs[:-1]] = pointers[runs[:-1]]
    deltas, counts = (
        byte_slices(values.astype("<u4"), 4 * runs).cast(pa.binary())
        for values in (deltas, counts)
    )
    yield pa.record_batch(
        {"segment": segments[runs[:-1]], "gaps": deltas, "counts": counts}
    )


def _read_phrases(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        deltas, counts = (
            np.frombuffer(segment[name][0].as_py(), "<u4").astype(np.int64)
            for name in ("gaps", "counts")
        )
        words, (first_words, n_extra_words) = Words(segment["text"]), np.divmod(
            deltas.cumsum(), max_words
        )
        starts = words.starts[first_words]
        lengths = words.ends[first_words + n_extra_words] - starts
        content = np.frombuffer(words.data, np.uint8)[
            arrays.concat_ranges(starts, lengths)
        ]
        phrases = string_slices(content, arrays.lengths_to_offsets(lengths)).cast(
            pa.string()
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(segment["lang"][0], len(counts)),
                "phrase": phrases,
                "n": counts,
            }
        )
