"""Vectorised word splitting and hashing on the UTF-8 buffer of a batch of texts, without creating Python strings."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyframe.llm.arrays import mix64, row_indices, concat_ranges

# Odd multipliers for two independent polynomial hashes modulo 2^64. Each also seeds the corresponding word hashes.
BASE = 0xD1342543DE82EF95
SECOND_BASE = 0xAF251AF3B0F025B5

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``byte_mask`` lookup table for the bytes that match ``pattern``."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to a ``byte_class``."""
    return np.frombuffer(data.translate(table), bool)


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def string_slices(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Return a zero-copy string array of the UTF-8 slices between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def byte_slices(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Like ``string_slices``, but for arbitrary binary data."""
    return string_slices(data, offsets).view(pa.large_binary())


def lookup_indices(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or -1 if it is not found."""
    return (
        pc.index_in(hashes.view(np.int64), pa.array(known_hashes.view(np.int64)))
        .fill_null(-1)
        .to_numpy()
    )


class Words:
    """The words (maximal runs of ``word_bytes``) in a batch of texts, indexed across the whole batch.

    ``data`` holds the newline-terminated texts at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_offsets = to_utf8_buffer(terminated)
        bounds = np.flatnonzero(
            np.diff(byte_mask(self.data, word_bytes), prepend=False)
        )
        self.starts = bounds[::2].copy()
        self.ends = bounds[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lower-case the texts and split them on whitespace and on ASCII, typographic or CJK punctuation."""
        data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
        data = np.frombuffer(data, np.uint8).copy()
        # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation and E3 80 for CJK punctuation.
        two_byte_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero(data | 1 == 0xE3)
        data[two_byte_starts[:, None] + np.arange(2)] = ord(" ")
        data[
            three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
        ] = ord(" ")
        return cls(string_slices(data, offsets), ALPHANUMERIC)

    @functools.cached_property
    def owner(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return row_indices(self.offsets)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return self._seeded_hashes(BASE)

    def _seeded_hashes(self, seed: int) -> np.ndarray:
        """Hash every word with ``seed``. Words of up to 16 bytes take a vectorised path as two 64-bit integers.

        Each integer is added back after mixing (feed-forward), so no step can be inverted to find a preimage.
        """
        lengths = self.ends - self.starts
        head = self.leading_bytes(8)
        hashes = mix64(head ^ np.uint64(seed)) + head + lengths.view(np.uint64)
        over_8 = np.flatnonzero(lengths > 8)
        tail = (
            self._eight_bytes[self.starts[over_8] + 8]
            & _LOW_BYTES[np.minimum(lengths[over_8] - 8, 8)]
        )
        hashes[over_8] += mix64(hashes[over_8] ^ tail) + tail
        over_16 = over_8[lengths[over_8] > 16]
        bounds = zip(self.starts[over_16].tolist(), self.ends[over_16].tolist())
        hashes[over_16] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b], seed) for a, b in bounds),
            np.uint64,
        )
        return mix64(hashes)

    @functools.cached_property
    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the raw bytes of every word."""
        bounds = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return byte_slices(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def leading_bytes(self, count: int) -> np.ndarray:
        """Pack up to ``count`` leading bytes (at most 8) of each word into an integer."""
        return (
            self._eight_bytes[self.starts]
            & _LOW_BYTES[np.minimum(self.ends - self.starts, count)]
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def rabin_karp(
        self, starts: np.ndarray, lengths: np.ndarray | int, base: int = BASE
    ) -> np.ndarray:
        """Compute polynomial rolling hashes of word spans. Prefix sums make each one O(1) regardless of its length."""
        hashes = self.hashes if base == BASE else self._seeded_hashes(base)
        n_words = len(self.starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            hashes * np.full(n_words, base, np.uint64).cumprod(), out=prefix_sums[1:]
        )
        inverse_powers = np.full(n_words, pow(base, -1, 1 << 64), np.uint64).cumprod()
        return (
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        ).view(np.int64)
