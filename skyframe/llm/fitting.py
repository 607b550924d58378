"""Utilities for drawing a bounded, stratified sample of labelled documents and fitting a small model to it."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, row_number, xxhash64

from skyframe.operators.relational import look_up, adaptive_lookup_join
from skyframe.workspace import materialize

_CONVERGENCE_WINDOW = 10


def sample_by_label(
    documents: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> DataFrame:
    """Return a hash-based sample of ``text`` and ``label``, with at most ``per_label`` rows per label value.

    ``weight`` is the number of labelled ids each row represents. Null labels and ids are ignored, and an id with
    several labels takes the highest. Documents sharing an id are deduplicated by keeping the maximum text.
    The sampled ids are broadcast when there are few enough, so only their texts are shuffled.
    """
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .dropna()
    )
    weights = labels.groupBy("label").agg(
        greatest(count("*") / per_label, lit(1.0)).alias("weight")
    )
    hashed = look_up(labels, weights, ["label"]).withColumn(
        "draw", xxhash64("doc_id") / 2.0**64 + 0.5
    )
    # Pre-filter so the ranking task gets little more than the sample. The lowest hashes almost certainly pass.
    candidates = hashed.filter(
        col("draw") * col("weight") <= 1 + 8 / math.sqrt(per_label) + 30 / per_label
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    sampled_ids = materialize(
        candidates.withColumn("turn", rank)
        .filter(col("turn") <= per_label)
        .drop("draw", "turn")
    )
    sample = adaptive_lookup_join(
        documents.select("doc_id", "text"), sampled_ids, ["doc_id"]
    )
    return (
        sample.groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    lower_bounds: np.ndarray,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Minimise an objective with Rprop (Riedmiller and Braun, 1993), starting at ``x0``, subject to ``lower_bounds``.

    Each parameter has its own step size, which grows while its gradient keeps the same sign and shrinks when the sign
    flips, so rare and frequent features need no shared learning rate. Stops when the total improvement over the most
    recent steps, estimated from their gradients, falls below ``tolerance``.
    """
    params = x0.astype(float)
    step_sizes = np.full(len(x0), 0.05)
    prev_direction = np.zeros(len(x0))
    improvements = deque([np.inf], maxlen=_CONVERGENCE_WINDOW)
    while sum(improvements) >= tolerance:
        gradient = gradient_fn(params).round(9)
        direction = -np.sign(gradient)
        direction[(params <= lower_bounds) & (direction < 0)] = 0
        sign_agreement = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        prev_direction = np.where(sign_agreement < 0, 0, direction)
        new_params = np.maximum(params + prev_direction * step_sizes, lower_bounds)
        improvements.append(gradient @ (params - new_params))
        params = new_params
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
