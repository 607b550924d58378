"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skyframe.llm import arrays

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_ABSTAIN = 0x0101010101010101
_CANDIDATE_BATCH_SIZE = 1 << 20


class BitVotes:
    """Prefix sums of per-word votes on the 64 SimHash bits: 2 if the bit is set, 0 if not, 1 for an ignored word.

    Counters are packed into 64-bit integers as tightly as the window size allows: eight per integer for up to 127
    words. Carries between counters cancel when two prefix sums are subtracted.
    """

    def __init__(self, hashes: np.ndarray, ignored: np.ndarray):
        self._votes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(
            -1, 8
        ) << np.uint64(1)
        self._votes[ignored] = _ABSTAIN
        self._totals: dict[np.dtype, np.ndarray] = {}

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash of every sliding window of ``size`` words."""
        dtype = np.min_scalar_type(2 * size)
        if dtype not in self._totals:
            votes = self._votes.view(np.uint8).astype(dtype, copy=False).view(np.uint64)
            self._totals[dtype] = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
            np.cumsum(votes, axis=0, out=self._totals[dtype][1:])
        window_sums = (self._totals[dtype][size:] - self._totals[dtype][:-size]).view(
            dtype
        )
        return np.packbits(window_sums > size).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) with a table for each 16-bit block.

    Block ``b`` has a search radius of ``(radius - b) // 4`` bits. Fingerprints that exceed it in every block differ
    in more than ``radius`` bits, so there are no false negatives. Each fingerprint is indexed under every value
    within a block's radius, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block in range(min(_BLOCKS, radius + 1)):
            flip_masks = values[np.bitwise_count(values) <= (radius - block) // _BLOCKS]
            bucket_keys = (
                fingerprints.view(np.uint16)[block::_BLOCKS, None] ^ flip_masks
            ).ravel()
            counts = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    arrays.lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and fingerprint indices for pairs within the radius. A pair may appear once per block."""
        for block, (occupied, offsets, entries) in enumerate(self._tables):
            values = queries.view(np.uint16)[block::_BLOCKS].astype(np.intp)
            hits = np.flatnonzero(occupied[values])
            starts = offsets[values[hits]]
            counts = offsets[values[hits] + 1] - starts
            step = max(1, _CANDIDATE_BATCH_SIZE // counts.max(initial=1))
            for batch in (
                slice(start, start + step) for start in range(0, len(hits), step)
            ):
                query_idx = np.repeat(hits[batch], counts[batch])
                entry_idx = entries[arrays.concat_ranges(starts[batch], counts[batch])]
                matches = np.flatnonzero(
                    np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                    <= self._radius
                )
                if len(matches):
                    yield query_idx[matches], entry_idx[matches]
