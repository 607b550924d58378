"""Toxicity grading with cumulative-link ordinal regression on word and word-stem features.

All grades share one weight per term, and each has a threshold: ``P(grade > k) = sigmoid(score - threshold[k])``,
where the score is the sum of the weights of a text's distinct terms. Weights are sparse and non-negative, so padding
toxic text with harmless words does not lower its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from skyframe.llm import arrays
from skyframe.llm.fitting import sample_by_label, minimise, sigmoid
from skyframe.llm.rows import add_computed_columns, text, temp_column_name
from skyframe.llm.words import Words, lookup_indices
from skyframe.workspace import scratch

_STEM_BYTES = (4, 6, 8)
_SPARSITY, _SHRINKAGE = 0.5, 0.1
_LEAST_THRESHOLD_GAP = 0.01
_TOLERANCE_PER_DOCUMENT = 1e-5
# Minimum likelihood gradient at weight 0 for a term to enter the active set, and the base number added per iteration.
_LEAST_SLOPE, _TERMS_AT_ONCE = 0.05, 300
_EXAMPLE_BATCH_SIZE = 2000
_FOLDS, _CUTOFFS = 4, np.geomspace(0.5, 0.01, 60)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: hashed ``terms``, their ``weights``, ascending ``grades`` and the ``thresholds`` between grades.

    A text is classified as toxic if its probability of being above the lowest grade exceeds ``cutoff``.
    """

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray
    cutoff: float = 0.5

    def predict(self, texts: pa.Array) -> dict:
        """Compute the columns added by ``grade`` for a batch of texts."""
        rows, term_indices = _known_terms(*_terms(texts), self.terms)
        prob_above = sigmoid(
            np.bincount(rows, self.weights[term_indices], len(texts))[:, None]
            - self.thresholds
        )
        median = np.maximum(
            (prob_above > 0.5).sum(axis=1),
            (prob_above[:, :1] > self.cutoff).sum(axis=1),
        )
        median *= np.bincount(rows, minlength=len(texts)) > 0
        return {
            "expected_severity": self.grades[0]
            + prob_above @ np.diff(self.grades).astype(float),
            "toxic_probability": prob_above[:, :1].sum(axis=1),
            "grade": self.grades[median],
            "toxic": median > 0,
        }


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_per_grade: int = 10_000,
    n_toxic_grades: int = 2,
    max_fpr: float = 0.02,
) -> SeverityModel:
    """Fit a model on at most ``sample_per_grade`` labelled documents per grade, using all their terms.

    ``labels`` has ``doc_id`` and integer grades in ``label_col``, where the lowest means clean. For binary labels,
    an initial fit identifies the toxic terms, and the positive examples are then binned into ``n_toxic_grades``
    grades by their toxic term count. Pass 1 to keep the labels binary.

    The cutoff is chosen by cross-validation to minimise the sum of the false negative and false positive rates.
    The false positive rate stays within ``max_fpr``, provided that a cutoff of 0.5 meets that limit.

    Duplicate texts count once. With fewer than two grades (e.g. empty input), the model predicts every text as clean.
    """
    sample = sample_by_label(documents, labels, label_col, sample_per_grade)
    with scratch(documents.sparkSession) as persist:
        examples = persist(
            add_computed_columns(sample, "terms array<bigint>", _extract_terms, text())
            .drop("text")
            .distinct()
        )
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return SeverityModel(
                np.zeros(0, np.int64), np.zeros(0), np.zeros(1, int), np.zeros(0)
            )
        # Weights are non-negative, so terms that occur only in clean texts would always have weight 0.
        candidate_terms = (
            examples.filter(col("label") > min(label_counts))
            .select(explode("terms").alias("term"))
            .distinct()
        )
        terms = np.sort(candidate_terms.toArrow()["term"].to_numpy())
        encoded = add_computed_columns(
            examples,
            "known array<int>",
            lambda batch: _extract_known_terms(batch, terms),
            col("terms"),
        )
        fold = pmod(xxhash64("terms"), lit(_FOLDS)).alias("fold")
        encoded = encoded.select("label", "weight", "known", fold).toArrow()

    offsets, columns = arrays.from_lists(encoded["known"])
    sample = _TrainingSample(terms, offsets, columns.to_numpy())
    grades = encoded["label"].to_numpy()
    # Weight each example by the number of documents it represents to restore the original class distribution.
    sample_weight = encoded["weight"].to_numpy() / pc.min(encoded["weight"]).as_py()
    folds = encoded["fold"].to_numpy()
    is_toxic = grades > grades.min()
    if len(label_counts) == 2 and n_toxic_grades > 1:
        toxic_term_counts = sample.scores(sample.fit(grades, sample_weight)[0] > 0)
        bin_edges = np.quantile(
            toxic_term_counts[is_toxic], np.arange(1, n_toxic_grades) / n_toxic_grades
        )
        grades = is_toxic * (1 + np.searchsorted(bin_edges, toxic_term_counts))

    cv_probs = np.zeros(len(grades))
    for held_out in (folds == fold_id for fold_id in range(_FOLDS)):
        weights, thresholds = sample.fit(grades, sample_weight * ~held_out)
        cv_probs[held_out] = sigmoid(sample.scores(weights) - thresholds[0])[held_out]
    tpr, fpr = (
        np.average(cv_probs[mask, None] > _CUTOFFS, 0, sample_weight[mask])
        for mask in (is_toxic, ~is_toxic)
    )
    cutoff = float(_CUTOFFS[np.where(fpr <= max_fpr, tpr - fpr, -1).argmax()])

    weights, thresholds = sample.fit(grades, sample_weight)
    return SeverityModel(
        terms[weights > 0], weights[weights > 0], np.unique(grades), thresholds, cutoff
    )


def grade(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the ``expected_severity``, ``toxic_probability``, ``grade`` and ``toxic`` columns.

    The grade is the predicted median, but a toxic text never gets the lowest grade. Texts with no toxic terms,
    including null or empty ones, are clean. Long texts are not truncated, and ties go to the lower grade. Rows are
    scored independently, so ids may be null or duplicated. Empty input returns no rows.
    """
    output_schema = (
        "expected_severity double, toxic_probability double, grade int, toxic boolean"
    )
    return add_computed_columns(documents, output_schema, model.predict, text())


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that ``grade`` classifies as toxic, preserving the input schema."""
    flag_col = temp_column_name()
    scored = add_computed_columns(
        documents,
        f"{flag_col} boolean",
        lambda texts: {flag_col: model.predict(texts)["toxic"]},
        text(),
    )
    return scored.filter(~col(flag_col)).drop(flag_col)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem. Stems match unseen inflections and compounds."""
    words = Words.normalised(texts)
    rows = [words.owner]
    hashes = [words.hashes]
    lengths = words.ends - words.starts
    prefixes = words.leading_bytes(8)
    for size in _STEM_BYTES:
        longer = np.flatnonzero(lengths > size)
        rows.append(words.owner[longer])
        hashes.append(arrays.mix64(prefixes[longer] & np.uint64(256**size - 1)))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _known_terms(
    rows: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, term index) pairs for terms found in ``vocabulary``."""
    indices = lookup_indices(hashes, vocabulary)
    return np.divmod(
        np.unique(rows[indices >= 0] * len(vocabulary) + indices[indices >= 0]),
        max(len(vocabulary), 1),
    )


def _extract_terms(texts: pa.Array) -> dict:
    rows, hashes = _terms(texts)
    order = np.lexsort([hashes, rows])
    order = order[arrays.run_starts(rows[order], hashes[order])]
    return {
        "terms": arrays.as_lists(
            np.searchsorted(rows[order], np.arange(len(texts) + 1)), hashes[order]
        )
    }


def _extract_known_terms(term_lists: pa.Array, vocabulary: np.ndarray) -> dict:
    offsets, hashes = arrays.from_lists(term_lists)
    rows, term_indices = _known_terms(
        arrays.row_indices(offsets), hashes.to_numpy(), vocabulary
    )
    return {
        "known": arrays.as_lists(
            np.searchsorted(rows, np.arange(len(offsets))),
            term_indices.astype(np.int32),
        )
    }


def _compute_gradients(
    scores: np.ndarray, gaps: np.ndarray, ranks: np.ndarray, sample_weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the negative log-likelihood with respect to ``scores`` and ``gaps``.

    ``gaps`` holds the first threshold followed by positive increments, which keeps the thresholds ordered.
    """
    cutpoints = np.r_[-np.inf, gaps.cumsum(), np.inf]
    upper_grad = sample_weight * sigmoid(scores - cutpoints[ranks + 1])
    lower_grad = sample_weight * sigmoid(cutpoints[ranks] - scores)
    width_term = sample_weight / np.expm1(np.diff(cutpoints))[ranks]
    cutpoint_grad = (
        np.bincount(ranks, lower_grad + width_term)[1:]
        - np.bincount(ranks, upper_grad + width_term)[:-1]
    )
    return upper_grad - lower_grad, cutpoint_grad[::-1].cumsum()[::-1]


@dataclass(frozen=True)
class _TrainingSample:
    """A binary document-term matrix in CSR layout: ``offsets`` delimits rows and ``columns`` indexes ``terms``."""

    terms: np.ndarray
    offsets: np.ndarray
    columns: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        rows, columns = self._entries(weights > 0)
        return np.bincount(rows, weights[columns], len(self.offsets) - 1)

    def fit(
        self, labels: np.ndarray, sample_weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term weights and thresholds that maximise the penalised likelihood.

        Most weights stay 0, so only an active set is optimised. It grows until no other term would improve the fit.
        """
        ranks = np.unique(labels, return_inverse=True)[1]
        doc_freq = self._per_term(np.ones(len(labels)))
        weights = np.zeros(len(self.terms))
        gaps = np.ones(ranks.max())
        active = np.zeros(len(self.terms), bool)
        while True:
            weights[active], gaps = self._fit_some(
                active, weights[active], gaps, ranks, sample_weight
            )
            score_grad, _ = _compute_gradients(
                self.scores(weights), gaps, ranks, sample_weight
            )
            gains = -self._per_term(score_grad) - _SPARSITY
            candidates = np.flatnonzero((gains >= _LEAST_SLOPE) & ~active)
            if not len(candidates):
                return weights, gaps.cumsum()
            ranked = candidates[
                np.argsort(
                    -gains[candidates].round(6) / np.sqrt(doc_freq[candidates]),
                    kind="stable",
                )
            ]
            active[ranked[: max(_TERMS_AT_ONCE, active.sum())]] = True

    def _fit_some(
        self,
        active: np.ndarray,
        weights: np.ndarray,
        gaps: np.ndarray,
        ranks: np.ndarray,
        sample_weight: np.ndarray,
    ) -> list[np.ndarray]:
        rows, columns = self._entries(active)
        columns, n_active = (active.cumsum() - 1)[columns], len(weights)

        def gradient(params: np.ndarray) -> np.ndarray:
            scores = np.bincount(rows, params[columns], len(ranks))
            score_grad, gap_grad = _compute_gradients(
                scores, params[n_active:], ranks, sample_weight
            )
            return np.r_[
                np.bincount(columns, score_grad[rows], n_active)
                + _SPARSITY
                + _SHRINKAGE * params[:n_active],
                gap_grad,
            ]

        lower_bounds = np.r_[
            np.zeros(n_active), -np.inf, np.full(len(gaps) - 1, _LEAST_THRESHOLD_GAP)
        ]
        tolerance = _TOLERANCE_PER_DOCUMENT * (sample_weight.sum() + 1)
        return np.split(
            minimise(gradient, np.append(weights, gaps), lower_bounds, tolerance),
            [n_active],
        )

    def _per_term(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the examples containing each term, in batches to limit memory usage."""
        totals = np.zeros(len(self.terms))
        for start in range(0, len(values), _EXAMPLE_BATCH_SIZE):
            offsets = self.offsets[start : start + _EXAMPLE_BATCH_SIZE + 1]
            repeated = values[start : start + _EXAMPLE_BATCH_SIZE].repeat(
                np.diff(offsets)
            )
            totals += np.bincount(
                self.columns[offsets[0] : offsets[-1]], repeated, len(totals)
            )
        return totals

    def _entries(self, term_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of every occurrence of the terms selected by ``term_mask``."""
        indices = np.flatnonzero(term_mask[self.columns])
        return (
            np.searchsorted(self.offsets, indices, "right") - 1,
            self.columns[indices],
        )
