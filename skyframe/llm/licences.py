"""Licence detection using a positional inverted index of the rare words in standard notices.

The first pass counts the files containing each notice word to compute its inverse document frequency (IDF). The
second looks up each file's highest-IDF licence words in the index, where each posting gives a candidate start position
for its notice. Candidates are verified by matching the notice's other terms at their relative positions, and its
required phrases must match exactly. No text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_union,
    coalesce,
    explode,
    lit,
    sort_array,
)

from skyframe.llm import arrays
from skyframe.llm.licence_notices import LICENCE_NAMES, NOTICES, Notice
from skyframe.llm.rows import add_computed_columns, text
from skyframe.llm.words import ALPHANUMERIC, Words, lookup_indices

# Maximum distance, in words, between a term and its expected position in the notice.
_MAX_DRIFT = 4
_OUTPUT_SCHEMA = """
    n_words bigint, mentions array<struct<word: bigint, label: string>>,
    notices array<struct<label: string, word: bigint, score: double>>"""


def scan(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    names: Mapping[str, str] = LICENCE_NAMES,
    min_score: float = 0.7,
) -> DataFrame:
    """Detect the licences in each text. Words are runs of ASCII letters, digits and non-ASCII, with A-Z lower-cased.

    Adds:

    - ``n_words``;
    - ``mentions``: ``word`` (0-based position) and ``label`` for each occurrence of a phrase in ``names``, in order;
    - ``notices``: ``label``, ``word`` and ``score`` of the best verified notice per licence, the earliest on a tie.
      The score is the fraction of the notice's total IDF matched at the expected positions, at least ``min_score``;
    - ``labels``: the distinct labels from ``mentions`` and ``notices``, sorted;
    - ``score``: the highest notice score, or 0 if no notice matches.

    A null or empty text has no words, no labels and score 0. Long texts are not truncated. Every row counts as a
    separate file regardless of its id, including duplicate rows. Empty input produces no rows.
    """
    phrases = [*names, *(phrase for notice in notices for phrase in _phrases(notice))]
    vocabulary = np.unique(_words(pa.array(phrases, pa.string())).hashes)
    index = _NoticeIndex(
        vocabulary,
        _compute_idf(documents, vocabulary),
        phrases,
        notices,
        names,
        min_score,
    )
    scanned = add_computed_columns(documents, _OUTPUT_SCHEMA, index.scan, text())
    labels = sort_array(array_union("mentions.label", "notices.label"))
    return scanned.withColumns(
        {"labels": labels, "score": coalesce(array_max("notices.score"), lit(0.0))}
    )


def _phrases(notice: Notice) -> tuple[str, ...]:
    return notice.wording, *notice.required, *notice.excluded


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _compute_idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's IDF over all files, collecting at most one row per term. Sentinel term -1 counts the files."""
    terms = add_computed_columns(
        documents.select("text"),
        "terms array<int>",
        partial(_distinct_terms, vocabulary),
        text(),
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, count in (
        terms.select(explode(array_append("terms", -1)))
        .groupBy("col")
        .count()
        .collect()
    ):
        doc_freqs[term] = count
    return 1 + np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))


def _distinct_terms(vocabulary: np.ndarray, texts: pa.Array) -> dict:
    files = _FilePostings(texts, vocabulary)
    terms, positions = np.divmod(files.postings[:-1], files.stride)
    row_indices = files.words.owner[positions]
    first_occurrences = arrays.run_starts(terms, row_indices)
    terms = terms[first_occurrences].astype(np.int32)
    row_indices = row_indices[first_occurrences]
    offsets = arrays.lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return {"terms": arrays.as_lists(offsets, terms[np.argsort(row_indices)])}


class _FilePostings:
    """Positional index of the licence terms in a batch of files, as sorted ``postings``: ``term * stride + position``."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        self.words = _words(texts)
        self.terms = lookup_indices(self.words.hashes, vocabulary).astype(np.int64)
        self.stride = len(self.terms) + 1
        positions = np.flatnonzero(self.terms >= 0)
        self.postings = np.append(
            np.sort(self.terms[positions] * self.stride + positions),
            len(vocabulary) * self.stride,
        )

    def places(self, term: int) -> np.ndarray:
        start, end = np.searchsorted(
            self.postings, [term * self.stride, (term + 1) * self.stride]
        )
        return self.postings[start:end] - term * self.stride

    def holds(self, term: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return whether the term occurs in each position range ``[start, end)``."""
        return (
            self.postings[np.searchsorted(self.postings, term * self.stride + start)]
            < term * self.stride + end
        )

    def phrase_starts(self, phrase: np.ndarray, rarest_offset: int) -> np.ndarray:
        """Return the start of each exact phrase match within a single file, anchored on the term at ``rarest_offset``."""
        positions = self.places(phrase[rarest_offset])
        starts = positions - rarest_offset
        row_indices = self.words.owner[positions]
        starts = starts[
            (starts >= self.words.offsets[row_indices])
            & (starts + len(phrase) <= self.words.offsets[row_indices + 1])
        ]
        return starts[
            (self.terms[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
        ]


class _NoticeIndex:
    """Inverted index of ``(notice, offset)`` postings for enough of each notice's rarest terms that any match has one."""

    def __init__(
        self,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        phrases: Iterable[str],
        notices: Sequence[Notice],
        names: Mapping[str, str],
        min_score: float,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._names = names
        self._min_score = min_score
        self._terms = {
            phrase: np.searchsorted(vocabulary, _words(pa.array([phrase])).hashes)
            for phrase in phrases
        }
        self._postings = defaultdict(list)
        for notice in notices:
            terms = self._terms[notice.wording]
            order = np.argsort(-idf[terms], kind="stable")
            remaining_idf_fraction = (
                idf[terms[order]][::-1].cumsum()[::-1] / idf[terms].sum()
            )
            for offset in order[remaining_idf_fraction.round(9) >= min_score]:
                self._postings[terms[offset]].append((notice, offset))

    def scan(self, texts: pa.Array) -> dict:
        files = _FilePostings(texts, self._vocabulary)
        row_indices = files.words.owner
        row_offsets = files.words.offsets
        mentions = [[] for _ in range(len(texts))]
        best_matches = [{} for _ in range(len(texts))]
        for name, label in self._names.items():
            for start in self._phrase_starts(files, name):
                mentions[row_indices[start]].append(
                    (start - row_offsets[row_indices[start]], label)
                )
        for score, row, position, label in sorted(
            self._verified(files), key=lambda match: (-match[0], match[2])
        ):
            best_matches[row].setdefault(label, (label, position, score))
        return {
            "n_words": files.words.counts,
            "mentions": list(map(sorted, mentions)),
            "notices": [sorted(matches.values()) for matches in best_matches],
        }

    def _phrase_starts(self, files: _FilePostings, phrase: str) -> np.ndarray:
        return files.phrase_starts(
            self._terms[phrase], self._idf[self._terms[phrase]].argmax()
        )

    def _verified(self, files: _FilePostings) -> Iterator[tuple[float, int, int, str]]:
        """Yield the score, row index, start position and label of each candidate that matches its notice."""
        candidates_by_notice = defaultdict(list)
        for term, postings in self._postings.items():
            if len(positions := files.places(term)):
                for notice, offset in postings:
                    candidates_by_notice[notice].append(
                        np.stack([files.words.owner[positions], positions - offset])
                    )
        for notice, candidates in candidates_by_notice.items():
            row_indices, starts = np.unique(np.hstack(candidates), axis=1)
            bounds, terms = (
                files.words.offsets[row_indices],
                files.words.offsets[row_indices + 1],
            ), self._terms[notice.wording]

            def get_search_range(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
                return np.clip(starts + start - _MAX_DRIFT, *bounds), np.clip(
                    starts + end + _MAX_DRIFT, *bounds
                )

            matched_idf = sum(
                self._idf[term] * files.holds(term, *get_search_range(i, i + 1))
                for i, term in enumerate(terms)
            )
            scores = (matched_idf / self._idf[terms].sum()).round(9)
            is_match = scores >= self._min_score
            for phrase in (*notice.required, *notice.excluded):
                start, end = np.searchsorted(
                    self._phrase_starts(files, phrase), get_search_range(0, len(terms))
                )
                is_match &= (start < end) == (phrase in notice.required)
            relative_starts = np.maximum(starts - bounds[0], 0)
            yield from (
                (*match, notice.label)
                for match in zip(
                    scores[is_match], row_indices[is_match], relative_starts[is_match]
                )
            )
