"""A Bloom filter that cheaply rules out texts that cannot contain any of a large set of passages."""

from __future__ import annotations

import numpy as np

from skyframe.llm.arrays import mix64
from skyframe.llm.words import BASE, Words

_BITS_PER_SHINGLE, _PROBES = 64, 4
# Cap the filter at 32 MB, at the cost of more false positives as it fills up.
_MAX_BITS = 1 << 28


class ShingleBloomFilter:
    """A Bloom filter of passage shingles. A text passes if it has enough matching shingles close together."""

    def __init__(self, n_shingles: int):
        self._n_bits = min(
            _MAX_BITS, 1 << (_BITS_PER_SHINGLE * (n_shingles + 1)).bit_length()
        )
        self._bits = np.zeros(self._n_bits // 8, np.uint8)
        # Maps shingle length -> span -> lowest hit threshold among the passages added with those settings.
        self._needs: dict[int, dict[int, int]] = {}

    def add(
        self, word_hashes: np.ndarray, length: int, min_hits: int, span: int
    ) -> None:
        """Add a passage, so that a text passes if ``min_hits`` of its shingles start within ``span`` words."""
        probes = _shingle_hashes(word_hashes, length)
        for _ in range(_PROBES):
            np.bitwise_or.at(self._bits, *self._places(probes))
            probes = mix64(probes)
        min_hits_by_span = self._needs.setdefault(length, {})
        span = 1 << span.bit_length()
        min_hits_by_span[span] = min(min_hits, min_hits_by_span.get(span, min_hits))

    def passes(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a passage."""
        is_candidate = np.zeros(len(words.counts), bool)
        for length, min_hits_by_span in self._needs.items():
            probes = _shingle_hashes(words.hashes, length)
            hits = np.arange(len(probes))
            for _ in range(_PROBES):
                byte_idx, bit_masks = self._places(probes)
                present = np.flatnonzero(self._bits[byte_idx] & bit_masks)
                hits = hits[present]
                probes = mix64(probes[present])
            doc_idx = np.searchsorted(words.offsets, hits, "right") - 1
            for span, min_hits in min_hits_by_span.items():
                last = np.arange(min_hits - 1, len(hits))
                first = last - (min_hits - 1)
                is_candidate[
                    doc_idx[
                        first[
                            (hits[last] - hits[first] < span)
                            & (doc_idx[last] == doc_idx[first])
                        ]
                    ]
                ] = True
        return is_candidate

    def _places(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_idx = probes.view(np.int64) & (self._n_bits - 1)
        return bit_idx >> 3, np.uint8(1) << (bit_idx.astype(np.uint8) & 7)


def _shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes *= np.uint64(BASE)
        hashes += word_hashes[shift : shift + len(hashes)].view(np.uint64)
    return hashes
