"""Trie-based BPE encoding, and decoding of token ids back to text.

Each task inserts its previously unseen words into a trie and traverses it depth first. A node's state is the last
token of its prefix, computed from the states of its ancestors. Shared prefixes are therefore encoded only once, and
a word's tokens are recovered by backtracking through the states.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyframe.llm import arrays
from skyframe.llm.rows import add_computed_columns, text
from skyframe.llm.vocabulary import TokenizerFile, Vocabulary, spelled_bytes
from skyframe.llm.words import string_slices


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each text with a byte-level BPE tokenizer, adding ``token_ids`` and ``n_tokens`` columns.

    No special tokens are inserted, but any that appear in the text are encoded as such. Null and empty texts produce
    an empty list, and long texts are not truncated. Rows are encoded independently, so ids may be null or duplicated.
    Empty input returns no rows.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        TokenizerFile(tokenizer_path)
    )
    return add_computed_columns(
        documents,
        "token_ids array<int>, n_tokens bigint",
        partial(_encode, tokenizer),
        text(),
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    With a byte-level decoder, token bytes are decoded as UTF-8 and invalid sequences become U+FFFD. Without a
    decoder, token strings are joined with spaces. Null and unknown ids are skipped, and a null list produces an
    empty string. Long lists are not truncated. Rows are decoded independently, so duplicates are allowed. Empty
    input returns no rows.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(_Decoder(tokenizer_path))
    return add_computed_columns(
        encoded,
        "decoded string",
        lambda ids: {"decoded": decoder.value(ids)},
        col("token_ids"),
    )


def round_trip(
    documents: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single step, using one Python worker per task instead of two.

    If ``packed`` is set, ``token_ids`` is binary in the training shard format: little-endian unsigned 32-bit integers.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    tokenizer = broadcast(TokenizerFile(tokenizer_path))
    decoder = broadcast(_Decoder(tokenizer_path))

    def encode_and_decode(texts: pa.Array) -> dict:
        columns = _encode(tokenizer, texts)
        columns["decoded"] = decoder.value(columns["token_ids"])
        if packed:
            offsets, ids = arrays.from_lists(columns["token_ids"])
            columns["token_ids"] = string_slices(
                ids.to_numpy().astype("<u4"), 4 * offsets
            ).view(pa.large_binary())
        return columns

    added_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    return add_computed_columns(documents, added_schema, encode_and_decode, text())


def _encode(tokenizer: Broadcast, texts: pa.Array) -> dict:
    offsets, ids = tokenizer.value.map_chunks(texts, encode_chunks)
    return {"token_ids": arrays.as_lists(offsets, ids), "n_tokens": np.diff(offsets)}


def encode_chunks(
    vocabulary: Vocabulary, plain: list[str], others: list[str]
) -> Iterator[bytes]:
    """Yield packed token ids for each single-word chunk in ``plain``, then for each chunk in ``others``."""

    def pre_tokenize(chunk: str) -> Iterator[bytes | int]:
        for i, part in enumerate(vocabulary.split_specials(chunk)):
            yield from (
                [vocabulary.special_ids[part]]
                if i % 2
                else vocabulary.split_words(part)
            )

    words = vocabulary.plain_words(plain)
    split_chunks = [tuple(pre_tokenize(chunk)) for chunk in others]
    encodings = {
        token_id: array("i", [token_id]).tobytes()
        for token_id in vocabulary.special_ids.values()
    }
    encodings.update(
        _walk_trie(
            vocabulary, _build_trie(set(words).union(*split_chunks) - encodings.keys())
        )
    )
    yield from map(encodings.get, words)
    yield from (b"".join(map(encodings.get, chunk)) for chunk in split_chunks)


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a path-compressed trie whose nodes map the next byte to ``(word, depth, child)``.

    The child represents the prefix ``word[:depth]``. Shorter words are inserted first, so a node where a word ends
    is always labelled with that word.
    """
    root: dict = {}
    for word in sorted(words, key=len):
        node, depth = root, 0
        while edge := node.get(word[depth]):
            symbol, (edge_word, edge_depth, child) = word[depth], edge
            while depth < edge_depth and word[depth] == edge_word[depth]:
                depth += 1
            if depth < edge_depth:
                child = {edge_word[depth]: edge}
                node[symbol] = edge_word, depth, child
            node = child
        node[word[depth]] = word, len(word), {}
    return root


def _walk_trie(vocabulary: Vocabulary, root: dict) -> Iterator[tuple[bytes, bytes]]:
    """Yield each word with its packed token ids. ``last_tokens[n]`` is the state at byte depth ``n`` on this path."""
    extend = vocabulary.extend
    lengths = vocabulary.lengths
    last_tokens = [-1]
    stack = [(0, edge) for edge in root.values()]
    while stack:
        parent_depth, (word, depth, node) = stack.pop()
        del last_tokens[parent_depth + 1 :]
        for start in range(parent_depth, depth if node else depth - 1):
            last_tokens.append(extend(last_tokens, start, word[start]))
        if node:
            stack += [(depth, edge) for edge in node.values()]
        if depth == len(word):
            token = extend(last_tokens, depth - 1, word[-1] + vocabulary.word_end)
            ids = array("i")
            while depth:
                ids.append(vocabulary.ids[token])
                depth -= lengths[token]
                token = last_tokens[depth]
            yield word, ids[::-1].tobytes()


class _Decoder:
    """Decodes token id lists using an id-to-bytes lookup table. Unused ids, including the last entry, map to null."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_bytes())
        self._bytewise = config["decoder"] is not None
        to_bytes = spelled_bytes if self._bytewise else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        offsets, ids = arrays.from_lists(token_ids)
        unused_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.minimum(ids.fill_null(unused_id).to_numpy().astype(np.uint64), unused_id)
        )
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            offsets = arrays.lengths_to_offsets(arrays.row_sums(is_known, offsets))
            tokens = tokens.drop_null()
        if not self._bytewise:
            return pc.binary_join(arrays.as_lists(offsets, tokens), b" ")
        joined = pc.binary_join(arrays.as_lists(offsets, tokens), b"")
        return pa.array(
            [content.decode(errors="replace") for content in joined.to_pylist()]
        )
