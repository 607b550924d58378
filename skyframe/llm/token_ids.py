"""Batch encoding for jobs that only need token ids. Encoding is vectorised across uncached words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from skyframe.llm.bpe import encode_chunks
from skyframe.llm.vocabulary import TokenizerFile, Vocabulary
from skyframe.llm.words import byte_slices


def encode(tokenizer: TokenizerFile, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text to the same token ids as ``bpe.encode``, returned as offsets and 32-bit values."""
    return tokenizer.map_chunks(texts, _encode_chunks)


def _encode_chunks(
    vocabulary: Vocabulary, plain: list[str], others: list[str]
) -> Iterator[bytes]:
    return chain(
        _encode_words(vocabulary, vocabulary.plain_words(plain)),
        encode_chunks(vocabulary, [], others),
    )


def _encode_words(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """Encode words by finding the last token of every prefix byte by byte, then backtracking from each word's end.

    A dot marks each word's empty prefix.
    """
    codes = np.frombuffer(b".".join([b"", *words, b""]), np.uint8).astype(np.int64)
    is_separator = codes == ord(".")
    separator_idx = np.flatnonzero(is_separator)
    last_tokens = np.full(len(codes), -1)
    is_token_end = np.zeros(len(codes), bool)
    starts = np.zeros(len(codes), np.int64)
    ends = separator_idx[:-1] + 1
    codes[separator_idx[1:] - 1] += vocabulary.word_end
    while len(ends):
        tokens = codes[ends]
        starts[ends] = vocabulary.extend_all(last_tokens, ends - 1, tokens)
        last_tokens[ends] = tokens
        ends = ends[~is_separator[ends + 1]] + 1
    ends = separator_idx[1:] - 1
    while len(ends := ends[~is_separator[ends]]):
        is_token_end[ends], ends = True, starts[ends]
    token_ends = np.flatnonzero(is_token_end)
    return byte_slices(
        vocabulary.id_table[last_tokens[token_ends]],
        4 * np.searchsorted(token_ends, separator_idx),
    ).to_pylist()
