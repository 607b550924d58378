"""Compute exact token counts for every prefix of a text using dynamic programming.

A prefix's count is one more than the count of the prefix before its last token. A single pass fills this table for
the whole text, after which lengths, truncation points and token budgets are lookups. Counts are not monotonic: a
partial word often takes more tokens than the full word.
"""

from __future__ import annotations

import operator
from array import array
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from skyframe.llm import arrays
from skyframe.llm.rows import add_computed_columns, text
from skyframe.llm.vocabulary import WHITE_SPACE, TokenizerFile, Vocabulary
from skyframe.llm.words import CHARACTER_START, byte_mask, to_utf8_buffer

# Contractions that the byte-level pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    keep_table: bool = False,
) -> DataFrame:
    """Count the tokens in each text using a byte-level BPE tokenizer without normalisation.

    Adds ``n_bytes``, ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and ``fitting_chars``, the length of
    the longest prefix that encodes to at most ``limit`` tokens. If ``keep_table`` is set, also adds
    ``prefix_tokens``, the count after every character, for use with ``tokens_in_prefix`` and ``longest_prefix``.

    No special tokens are added, but one that appears in a text counts as a single token. Null texts are treated as
    empty, with zero tokens, and long texts are not truncated. Rows are processed independently, so ids may be null
    or duplicated. Empty input returns no rows.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    if not TokenizerFile(tokenizer_path).vocabulary.keeps_text:
        raise ValueError(
            "prefix counts need a tokenizer that encodes the text as it is"
        )
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        TokenizerFile(tokenizer_path)
    )
    output_ddl = (
        "n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint"
    )
    output_ddl += ", prefix_tokens array<int>" * keep_table
    return add_computed_columns(
        documents, output_ddl, partial(_count, tokenizer, limit), text()
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Look up the exact token count of a text's first ``n_chars`` characters in ``prefix_tokens``."""
    return coalesce(
        get(prefix_tokens, least(n_chars, size(prefix_tokens)).cast("int") - 1), lit(0)
    )


def longest_prefix(prefix_tokens: Column, max_tokens: Column) -> Column:
    """Look up the character length of the longest prefix with at most ``max_tokens`` tokens in ``prefix_tokens``."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= max_tokens, i + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def _count(tokenizer: Broadcast, limit: int, texts: pa.Array) -> dict:
    offsets, deltas = tokenizer.value.map_chunks(texts, _steps)
    prefix_counts = np.zeros(len(deltas) + 1, np.int32)
    np.cumsum(deltas, out=prefix_counts[1:])
    n_tokens = np.diff(prefix_counts[offsets])
    prefix_counts = prefix_counts[1:] - np.repeat(
        prefix_counts[offsets[:-1]], np.diff(offsets)
    )
    valid_ends = np.append(0, np.flatnonzero(prefix_counts <= limit) + 1)
    max_ends = valid_ends[np.searchsorted(valid_ends, offsets[1:], "right") - 1]
    return {
        "n_bytes": np.diff(to_utf8_buffer(texts)[1]),
        "n_tokens": n_tokens,
        "over_limit": n_tokens > limit,
        "fitting_chars": np.maximum(max_ends - offsets[:-1], 0),
        "prefix_tokens": arrays.as_lists(offsets, prefix_counts),
    }


def _steps(
    vocabulary: Vocabulary, plain: list[str], others: list[str]
) -> Iterator[bytes]:
    """Return the per-character token count deltas for each chunk."""
    return chain(
        _word_count_deltas(vocabulary, plain), _chunk_count_deltas(vocabulary, others)
    )


def _word_count_deltas(vocabulary: Vocabulary, words: list[str]) -> list[bytes]:
    """Compute count deltas byte by byte, vectorised across short words. A dot marks each word's empty prefix."""
    data = ".".join(["", *words, ""]).encode()
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    last_tokens = np.full(len(codes), -1)
    counts = np.zeros(len(codes), np.int32)
    ends = np.flatnonzero(codes[:-1] == ord(".")) + 1
    while len(ends):
        tokens = codes[ends]
        counts[ends] = counts[vocabulary.extend_all(last_tokens, ends - 1, tokens)] + 1
        last_tokens[ends] = tokens
        ends = ends[codes[ends + 1] != ord(".")] + 1
    counts = counts[:-1][byte_mask(data[1:], CHARACTER_START)]
    deltas = np.diff(counts)[counts[1:] > 0].tobytes()
    bounds = (4 * arrays.lengths_to_offsets(list(map(len, words)))).tolist()
    return [deltas[start:end] for start, end in zip(bounds, bounds[1:])]


def _chunk_count_deltas(vocabulary: Vocabulary, chunks: list[str]) -> Iterator[bytes]:
    @cache
    def get_word_prefix_counts(word: bytes) -> list[int]:
        """Return the token count of every prefix of a word, indexed by byte length."""
        last_tokens, counts = [-1], [0]
        for start, code in enumerate(word):
            last_tokens.append(vocabulary.extend(last_tokens, start, code))
            counts.append(counts[-vocabulary.lengths[last_tokens[-1]]] + 1)
        return counts

    def get_text_prefix_counts(part: str, base_count: int) -> list[int]:
        """Return the token count after each character, as if the text were truncated there and pre-tokenized again."""
        counts, trailing_space = [], b""
        for word in vocabulary.split_words(part):
            chars = word.decode()
            prefix_counts = list(
                compress(
                    get_word_prefix_counts(word)[1:],
                    (word[1:] + b" ").translate(CHARACTER_START),
                )
            )
            if trailing_space and chars[0] in WHITE_SPACE:
                # The pre-tokenizer does not split a whitespace run at the end of a text.
                prefix_counts[0] = (
                    get_word_prefix_counts(trailing_space + chars[0].encode())[-1]
                    - get_word_prefix_counts(trailing_space)[-1]
                )
            elif word in _LONG_CONTRACTIONS:
                prefix_counts[1] = 2
            counts += [base_count + count for count in prefix_counts]
            base_count += get_word_prefix_counts(word)[-1]
            trailing_space = word if chars[-1] in WHITE_SPACE else b""
        return counts

    for chunk in chunks:
        counts, parts = [0], vocabulary.split_specials(chunk)
        for part, special_token in zip(parts[::2], [*parts[1::2], ""]):
            # A special token is tokenized as ordinary text until its last character is reached.
            counts += get_text_prefix_counts(part + special_token[:-1], counts[-1])
            if special_token:
                counts.append(counts[-len(special_token)] + 1)
        yield array("i", map(operator.sub, counts[1:], counts)).tobytes()
