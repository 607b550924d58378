"""A linear-chain conditional random field that labels each line as content or boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyframe.llm.fitting import minimise, sigmoid

_REGULARISATION = 1.0
_TOLERANCE_PER_LINE = 1e-5


@dataclass(frozen=True)
class LineModel:
    """Scores a label sequence as its content lines' summed feature ``weights`` minus ``switch_cost`` per label change."""

    weights: np.ndarray
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of content lines by Viterbi decoding each text. Ties resolve to content.

        With two labels, only the score margin between the best paths ending in content and in boilerplate is needed.
        """
        margins = self.weights[features].sum(axis=1).tolist()
        cost = self.switch_cost
        is_content = [True] * len(margins)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for line in range(start + 1, end):
                margins[line] += min(max(margins[line - 1], -cost), cost)
            transition_bias = 0.0
            for line in reversed(range(start, end)):
                is_content[line] = margins[line] + transition_bias >= 0
                transition_bias = cost if is_content[line] else -cost
        return np.array(is_content, bool)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        chain_lines: int = 32,
    ) -> LineModel:
        """Fit by maximising the L2-regularised conditional likelihood. Each line is a row of feature indices.

        Lines are split into equal-length chains so that forward-backward can be vectorised across them.
        """
        chain_length = max(1, min(chain_lines, len(labels)))
        chains = np.resize(
            np.arange(len(labels)), (-(-len(labels) // chain_length), chain_length)
        ).T
        patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
        pattern_ids, labels = pattern_ids.ravel()[chains], labels[chains]

        def gradient(params: np.ndarray) -> np.ndarray:
            content_probs, switch_probs = marginals(
                params[:-1][patterns].sum(axis=1)[pattern_ids], params[-1]
            )
            residuals = np.bincount(
                pattern_ids.ravel(), (content_probs - labels).ravel(), len(patterns)
            )
            weight_grad = np.bincount(
                patterns.ravel(), np.repeat(residuals, patterns.shape[1]), n_features
            )
            return (
                np.append(
                    weight_grad, (labels[1:] != labels[:-1]).sum() - switch_probs.sum()
                )
                + _REGULARISATION * params
            )

        lower_bounds = np.append(np.full(n_features, -np.inf), 0)
        params = minimise(
            gradient,
            np.zeros(n_features + 1),
            lower_bounds,
            _TOLERANCE_PER_LINE * (labels.size + 1),
        )
        return cls(params[:-1], float(params[-1]))


def marginals(scores: np.ndarray, switch_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each line is content and that the label changes after it. Columns are chains."""
    forward, backward = scores.copy(), scores.copy()

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -switch_cost) - np.logaddexp(
            log_odds - switch_cost, 0
        )

    for line in range(1, len(scores)):
        forward[line] += compute_message(forward[line - 1])
        backward[-1 - line] += compute_message(backward[-line])
    before, after = forward[:-1], backward[1:]
    switch_log_odds = (
        np.logaddexp(before, after) - switch_cost - np.logaddexp(before + after, 0)
    )
    return sigmoid(forward + backward - scores), sigmoid(switch_log_odds)
