"""Benchmark decontamination: find documents that contain an evaluation item, verbatim or lightly edited.

Item lengths are rounded down by at most 20% to a small set of window sizes, and windows covering each item are
indexed by SimHash. Every document window of each size is looked up in the index. When a match falls within the
Hamming radius, the document's words at that position are compared against the full item.

The corpus is scanned once, without a shuffle. A Bloom filter selects the few texts with enough benchmark shingles to
possibly match, with no false negatives. Only those texts are fingerprinted and checked against the benchmark, which
is broadcast in size-bounded blocks, so the cost of processing clean text does not grow with the benchmark.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from skyframe.llm import arrays
from skyframe.llm.rows import add_computed_columns, attach, text, temp_column_name
from skyframe.llm.sieve import ShingleBloomFilter
from skyframe.llm.simhash import HammingIndex, BitVotes
from skyframe.llm.words import Words, lookup_indices
from skyframe.operators.relational import union_all
from skyframe.workspace import materialize, scratch

_LEAKS_SCHEMA = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"
# Words found in at least this many items and this fraction of all items are excluded from SimHash.
# Otherwise, unrelated windows would get similar fingerprints.
_COMMON_ITEMS, _COMMON_SHARE = 5, 0.05
_WINDOW_BATCH_SIZE = 1 << 14
# Window sizes are spaced about 20% apart, above and below this size.
_ANCHOR_SIZE = 127
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)


@dataclass(frozen=True)
class Settings:
    """Match thresholds and search parameters for leak detection.

    Similarity is the fraction of an item's distinct shingles found in one span of a document, with each shingle
    weighted by its words' IDF in the benchmark. ``radius`` is the maximum Hamming distance between 64-bit fingerprints
    for a candidate; verbatim copies have distance 0. Each broadcast block holds at most ``block_words`` words plus the
    length of the longest item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 11
    block_words: int = 250_000


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``: each matched item's ``item_id``, ``first_word`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation, and treats each
    character as a word in scripts without spaces. An item shorter than a shingle is treated as a single shingle, so
    even one-word items are detected.

    Null and empty texts are clean, and long texts are not truncated. Items without words never match, and duplicate
    items count once. If several positions tie, the first is reported. Rows are matched on their text, so ids may be
    null or duplicated. An empty benchmark leaves all documents clean, and empty ``documents`` returns no rows.
    """
    annotated_df = _attach_leaks(documents, benchmark, "leaks", settings)
    return annotated_df.withColumns(
        {"contaminated": isnotnull("leaks"), "leaks": coalesce("leaks", array())}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving the input schema."""
    leaks_col = temp_column_name()
    return (
        _attach_leaks(documents, benchmark, leaks_col, settings)
        .filter(isnull(leaks_col))
        .drop(leaks_col)
    )


def _attach_leaks(
    documents: DataFrame, benchmark: DataFrame, output_col: str, settings: Settings
) -> DataFrame:
    spark = documents.sparkSession
    join_keys = {"doc_id": col("doc_id"), "content": xxhash64("text")}
    texts_df = documents.select("doc_id", "text")
    with scratch(spark) as checkpoint:
        items_df = benchmark.select(col("item_id").cast("long"), "text")
        items_df = add_computed_columns(
            items_df, "words array<bigint>", _hash_words, text()
        ).drop("text")
        items_df = checkpoint(items_df.filter(F.size("words") > 0).distinct())
        frequencies_df = checkpoint(
            items_df.select(explode(array_distinct("words")).alias("word"))
            .groupBy("word")
            .count()
        )
        word_count = F.size("words")
        item_stats = [
            value or 0
            for value in items_df.agg(
                count("*"), F.sum(word_count), F.max(word_count)
            ).first()
        ]
        bloom_filter = ShingleBloomFilter(item_stats[1])
        broadcast_blocks = []
        match_dfs = []
        for block in _build_blocks(items_df, frequencies_df, settings, *item_stats):
            block.add_to(bloom_filter)
            broadcast_blocks.append(spark.sparkContext.broadcast(block))
        prefilter = functools.partial(
            _apply_prefilter, spark.sparkContext.broadcast(bloom_filter)
        )
        candidates_df = checkpoint(
            add_computed_columns(texts_df, "passes boolean", prefilter, text()).filter(
                "passes"
            )
        )
        for broadcast_block in broadcast_blocks:
            searched_df = add_computed_columns(
                candidates_df,
                f"leaks {_LEAKS_SCHEMA}",
                functools.partial(_search_leaks, broadcast_block),
                text(),
            )
            match_dfs.append(
                checkpoint(
                    searched_df.withColumns(join_keys).select(
                        *join_keys, explode("leaks").alias("leak")
                    )
                )
            )
            broadcast_block.unpersist()
        leaks_df = materialize(
            union_all(match_dfs)
            .groupBy(*join_keys)
            .agg(sort_array(collect_set("leak")).alias(output_col))
        )
    return attach(documents, leaks_df, **join_keys)


def _words(texts: pa.Array) -> Words:
    return Words.normalised(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def _apply_prefilter(sieve: Broadcast, texts: pa.Array) -> dict:
    return {"passes": sieve.value.passes(_words(texts))}


def _hash_words(texts: pa.Array) -> dict:
    words = _words(texts)
    return {"words": arrays.as_lists(words.offsets, words.hashes.view(np.int64))}


def _build_blocks(
    items_df: DataFrame,
    frequencies_df: DataFrame,
    settings: Settings,
    n_items: int,
    n_words: int,
    max_item_words: int,
) -> Iterator[_BenchmarkBlock]:
    """Split the benchmark into size-bounded blocks. Word weights are global, so the split does not affect results."""
    word_count = F.size("words")

    def get_max_block_size(block_count: int) -> int:
        sizes_df = items_df.groupBy(
            pmod(xxhash64("item_id", "words"), lit(block_count))
        ).agg(F.sum(word_count).alias("size"))
        return sizes_df.agg(F.max("size")).first()[0] or 0

    n_blocks = n_words // settings.block_words + 1
    while (
        n_blocks > 1
        and get_max_block_size(n_blocks) > settings.block_words + max_item_words
    ):
        n_blocks = math.ceil(n_blocks * 1.25)
    # Safe to collect: the number of common words is at most the average item length divided by _COMMON_SHARE.
    common_threshold = max(_COMMON_ITEMS, _COMMON_SHARE * n_items)
    common_words = (
        frequencies_df.filter(col("count") >= common_threshold)
        .toArrow()["word"]
        .to_numpy()
    )
    for block_id in range(n_blocks):
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "words"), lit(n_blocks)) == block_id
        )
        counts = frequencies_df.join(
            block_items.select(explode("words").alias("word")).distinct(), "word"
        ).toArrow()
        block_items = block_items.toArrow()
        offsets, words = arrays.from_lists(block_items["words"])
        idf = np.log1p(n_items / counts["count"].to_numpy())[
            lookup_indices(words.to_numpy(), counts["word"].to_numpy())
        ]
        yield _BenchmarkBlock(
            settings,
            block_items["item_id"].to_pylist(),
            offsets,
            words.to_numpy(),
            idf,
            common_words,
        )


def _window_size(n_words: int) -> int:
    size = _ANCHOR_SIZE
    while size + size // 4 <= n_words:
        size += size // 4
    while size > n_words:
        size -= max(1, size // 5)
    return size


@dataclass
class _BenchmarkBlock:
    """Benchmark items as flat word hash and weight arrays delimited by ``offsets``. Indexes are built on the workers."""

    settings: Settings
    item_ids: list[int | None]
    offsets: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    common: np.ndarray

    def votes(self, words: np.ndarray) -> BitVotes:
        return BitVotes(words, lookup_indices(words, self.common) >= 0)

    def shingle_weights(self, item: int) -> dict[tuple, float]:
        """Map each of an item's distinct shingles to the sum of its word weights."""
        item_slice = slice(*self.offsets[item : item + 2])
        length = min(self.settings.shingle_words, item_slice.stop - item_slice.start)
        return dict(
            zip(
                _shingles(self.words[item_slice], length),
                map(math.fsum, _shingles(self.weights[item_slice], length)),
            )
        )

    def add_to(self, sieve: ShingleBloomFilter) -> None:
        """Add each item to a Bloom filter, requiring the fewest shingle matches that could reach ``min_similarity``."""
        for item, words in enumerate(np.split(self.words, self.offsets[1:])[:-1]):
            cum_weights = np.sort(list(self.shingle_weights(item).values()))[
                ::-1
            ].cumsum()
            min_matches = 1 + int(
                np.searchsorted(
                    cum_weights / cum_weights[-1], self.settings.min_similarity - 1e-9
                )
            )
            sieve.add(
                words,
                min(self.settings.shingle_words, len(words)),
                min_matches,
                len(words) + 2 * _margin(len(words)),
            )

    @functools.cached_property
    def sieve(self) -> ShingleBloomFilter:
        """A Bloom filter containing only this block's items."""
        self.add_to(bloom_filter := ShingleBloomFilter(len(self.words)))
        return bloom_filter

    @functools.cached_property
    def indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """A fingerprint index per window size, with each window's item and start offset within that item."""
        windows_by_size = defaultdict(list)
        for item, (item_start, item_end) in enumerate(
            zip(self.offsets, self.offsets[1:])
        ):
            size = _window_size(item_end - item_start)
            fingerprints = self.votes(self.words[item_start:item_end]).fingerprints(
                size
            )
            last = len(fingerprints) - 1
            windows_by_size[size] += [
                (fingerprints[start], item, start)
                for start in (*range(0, last, size // 2 + 1), last)
            ]
        indexes, item_lengths = {}, np.diff(self.offsets)
        for size, entries in windows_by_size.items():
            fingerprints, items, starts = map(np.array, zip(*entries))
            # Single-shingle items can only match verbatim.
            radius = (
                self.settings.radius
                if (item_lengths[items] > self.settings.shingle_words).any()
                else 0
            )
            indexes[size] = HammingIndex(fingerprints, radius), items, starts
        return indexes

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied start word of the item) for windows within the Hamming radius."""
        batch_span = _WINDOW_BATCH_SIZE + max(self.indexes, default=0)
        for batch_start in range(0, len(words.hashes), _WINDOW_BATCH_SIZE):
            votes = self.votes(words.hashes[batch_start : batch_start + batch_span])
            matches = set()
            for size, (index, items, starts) in self.indexes.items():
                for window, entry in index.search(
                    votes.fingerprints(size)[:_WINDOW_BATCH_SIZE]
                ):
                    rows = words.owner[batch_start + window]
                    hits = np.stack(
                        [rows, items[entry], batch_start + window - starts[entry]],
                        axis=1,
                    )
                    matches.update(
                        map(
                            tuple,
                            hits[
                                batch_start + window + size <= words.offsets[rows + 1]
                            ].tolist(),
                        )
                    )
            yield from sorted(matches)

    def compare(self, item: int, words: np.ndarray, start: int) -> tuple[float, int]:
        """Return an item's similarity to the text at ``start`` and the position of the first matching word."""
        size = self.offsets[item + 1] - self.offsets[item]
        weights = self.shingle_weights(item)
        span_start = max(start - _margin(size), 0)
        span_shingles = _shingles(
            words[span_start : start + size + _margin(size)],
            min(self.settings.shingle_words, size),
        )
        similarity = math.fsum(
            weights[shingle] for shingle in weights.keys() & span_shingles
        ) / math.fsum(weights.values())
        return round(similarity, 12), next(
            (
                pos
                for pos, shingle in enumerate(span_shingles, span_start)
                if shingle in weights
            ),
            span_start,
        )


def _margin(n_words: int) -> int:
    """Return the padding added to each side of a candidate span, since edits shift word positions."""
    return n_words // 4


def _shingles(values: np.ndarray, length: int) -> list[tuple]:
    return list(zip(*(values[shift:].tolist() for shift in range(length))))


def _search_leaks(shared: Broadcast, texts: pa.Array) -> dict:
    block = shared.value
    words = _words(pc.if_else(block.sieve.passes(_words(texts)), texts, None))
    best_matches = [{} for _ in range(len(texts))]
    for row, item, start in block.candidates(words):
        best_similarity = (
            best_matches[row][item][-1] if item in best_matches[row] else 0
        )
        if best_similarity < 1:
            row_start, row_end = words.offsets[row : row + 2]
            similarity, first_word = block.compare(
                item, words.hashes[row_start:row_end].view(np.int64), start - row_start
            )
            if (
                similarity >= block.settings.min_similarity
                and similarity > best_similarity
            ):
                best_matches[row][item] = block.item_ids[item], first_word, similarity
    return {"leaks": [list(leaks.values()) for leaks in best_matches]}
