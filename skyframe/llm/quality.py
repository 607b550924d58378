"""Quality filtering using heuristic rules on text statistics and a line-level content/boilerplate classifier."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, xxhash64

from skyframe.llm import arrays
from skyframe.llm.crf import LineModel
from skyframe.llm.fitting import sample_by_label
from skyframe.llm.rows import add_computed_columns, text
from skyframe.llm.words import Words, byte_class, byte_mask, string_slices

_LEAST_WORDS = 10
_MOST_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_SENTENCE_END = byte_class(rb"[.?]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")

# Bin edges for each line-level metric. Every bin is a separate feature.
_BINS = {
    "words": [2, 4, 8, 16, 40, 100],
    "word_length": [2.5, 3.5, 5, 6.5, 8, 12],
    "symbol_share": [0.005, 0.03, 0.1, 0.25],
    "capital_share": [0.001, 0.15, 0.35, 0.55],
    "digit_share": [0.02, 0.2, 0.5],
    "repeat_share": [0.05, 0.3, 0.7],
    "stutter_share": [0.1, 0.3, 0.6],
    "ends_sentence": [1],
    "is_duplicate": [1],
    "is_first_or_last": [1],
}
_FEATURE_OFFSETS = arrays.lengths_to_offsets(
    [len(edges) + 1 for edges in _BINS.values()]
)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 3_000,
    max_lines: int = 200_000,
) -> LineModel:
    """Fit the line model on at most ``max_lines`` lines, sampled from up to ``max_docs_per_label`` documents per label.

    ``labels`` has ``doc_id`` and ``quality`` columns, where ``quality > 0`` marks a good document. Lines of good
    documents are labelled as content unless they duplicate an earlier line. All other lines are labelled as
    boilerplate unless a per-line classifier predicts content. Documents are concatenated in hash order so the model
    also sees transitions between the two labels. Duplicate texts count once. With no labelled lines, the model
    classifies every line as content.
    """
    sample = sample_by_label(
        documents, labels, "quality", max_docs_per_label
    ).withColumn("order", xxhash64("text"))
    output_schema = "lines array<struct<features: array<tinyint>, duplicate: boolean>>"
    lines = add_computed_columns(sample, output_schema, _describe_lines, text()).select(
        "order", "label", posexplode("lines")
    )
    lines = lines.distinct().orderBy("order", "label", "pos").limit(max_lines)
    lines = lines.select(
        "col.features", expr("label > 0 AND NOT col.duplicate").alias("content")
    ).toArrow()
    features = (
        arrays.from_lists(lines["features"])[1].to_numpy().reshape(-1, len(_BINS))
    )
    return _fit_lines(features, lines["content"].to_numpy())


def _fit_lines(features: np.ndarray, is_known_content: np.ndarray) -> LineModel:
    per_line_model = LineModel.fit(
        features, is_known_content, _FEATURE_OFFSETS[-1], chain_lines=1
    )
    return LineModel.fit(
        features,
        is_known_content | (per_line_model.weights[features].sum(axis=1) > 0),
        _FEATURE_OFFSETS[-1],
    )


def assess(
    documents: DataFrame, model: LineModel, min_content_share: float = 0.5
) -> DataFrame:
    """Compute quality metrics, classify lines, and flag the documents to keep. Words are split on ASCII whitespace.

    Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: fewer than 10 words, or over 20% of words in repeated 5-grams;
    - ``boilerplate_lines`` (zero-based line numbers) and ``content_share``, the fraction of words on content lines;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    Null or blank texts have all counts set to 0 and ``kept`` set to false. Long texts are not truncated. Rows are
    scored independently, so ``doc_id`` may be null or duplicated. Empty input produces no rows.
    """
    output_schema = """
        n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
        base_failed boolean, boilerplate_lines array<bigint>, content_share double, kept boolean"""
    return add_computed_columns(
        documents, output_schema, partial(_assess, model, min_content_share), text()
    )


class _LineStats:
    """Statistics for each non-blank line. The lines of text ``t`` are at ``offsets[t]:offsets[t + 1]``."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)
        line_bounds = np.append(
            0, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        first_words = np.searchsorted(words.starts, line_bounds)
        first_lines = np.searchsorted(line_bounds, words.text_offsets)
        nonblank_lines = np.flatnonzero(np.diff(first_words))
        self._byte_offsets = np.append(line_bounds[nonblank_lines], line_bounds[-1])
        self._word_offsets = np.append(first_words[nonblank_lines], first_words[-1])
        self.offsets = np.searchsorted(nonblank_lines, first_lines)
        self._owner = arrays.row_indices(self.offsets)
        self.numbers = nonblank_lines - first_lines[self._owner]

        self.n_words = np.diff(self._word_offsets)
        self.n_chars = arrays.row_sums(
            words.ends - words.starts, self._word_offsets
        ) - self._count(_CONTINUATION)
        self.n_symbols = self._count(_SYMBOL)
        self.n_repeats = arrays.row_sums(_in_repeated_window(words), self._word_offsets)
        line_codes = (
            string_slices(words.data, line_bounds)
            .dictionary_encode()
            .indices.to_numpy()[nonblank_lines]
        )
        self.duplicate = np.ones(len(nonblank_lines), bool)
        self.duplicate[
            np.unique(self._owner * len(line_bounds) + line_codes, return_index=True)[1]
        ] = False

    def _count(self, char_class: bytes) -> np.ndarray:
        return arrays.row_sums(
            byte_mask(self._words.data, char_class), self._byte_offsets
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(values, self.offsets)

    def features(self) -> np.ndarray:
        """Return a matrix of feature indices with one row per line and one column per metric."""
        words = self._words
        is_first = arrays.run_starts(self._owner)
        last_bytes = np.frombuffer(words.data, np.uint8)[
            words.ends[self._word_offsets[1:] - 1] - 1
        ]
        metrics = {
            "words": self.n_words,
            "word_length": self.n_chars / self.n_words,
            "symbol_share": self.n_symbols / self.n_chars,
            "capital_share": self._count(_CAPITAL) / self.n_chars,
            "digit_share": self._count(_DIGIT) / self.n_chars,
            "repeat_share": self.n_repeats / self.n_words,
            "stutter_share": arrays.row_sums(
                ~arrays.run_starts(words.hashes, words.owner), self._word_offsets
            )
            / self.n_words,
            "ends_sentence": byte_mask(last_bytes.tobytes(), _SENTENCE_END),
            "is_duplicate": self.duplicate,
            "is_first_or_last": is_first | np.roll(is_first, -1),
        }
        bins = np.stack(
            [
                np.searchsorted(edges, metrics[name], "right")
                for name, edges in _BINS.items()
            ],
            axis=1,
        )
        return (bins + _FEATURE_OFFSETS[:-1]).astype(np.int8)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_hashes = words.rabin_karp(starts, _REPEAT_WINDOW) + words.owner[starts]
    order = np.argsort(ngram_hashes)
    covered = np.zeros(len(words.starts), bool)
    covered[
        starts[order[arrays.equals_neighbour(ngram_hashes[order])], None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return covered


def _describe_lines(texts: pa.Array) -> dict:
    lines = _LineStats(texts)
    features = arrays.as_lists(
        np.arange(len(lines.numbers) + 1) * len(_BINS), lines.features().ravel()
    )
    return {
        "lines": arrays.as_lists(
            lines.offsets,
            arrays.as_structs(features=features, duplicate=lines.duplicate),
        )
    }


def _assess(model: LineModel, min_content_share: float, texts: pa.Array) -> dict:
    lines = _LineStats(texts)
    is_content = model.decode(lines.features(), lines.offsets)
    n_words = lines.per_text(lines.n_words)
    n_repeat_words = lines.per_text(lines.n_repeats)
    base_failed = (n_words < _LEAST_WORDS) | (
        100 * n_repeat_words > _MOST_REPEAT_PERCENT * n_words
    )
    content_share = lines.per_text(lines.n_words * is_content) / np.maximum(n_words, 1)
    return {
        "n_words": n_words,
        "word_chars": lines.per_text(lines.n_chars),
        "n_symbols": lines.per_text(lines.n_symbols),
        "n_dup_lines": lines.per_text(lines.duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "boilerplate_lines": arrays.as_lists(
            arrays.lengths_to_offsets(lines.per_text(~is_content)),
            lines.numbers[~is_content],
        ),
        "content_share": content_share,
        "kept": ~base_failed & (content_share >= min_content_share),
    }
