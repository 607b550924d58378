"""Test that stratified sampling respects its size limit and that the optimiser runs to convergence."""

import numpy as np
import pytest

from skyframe.llm.fitting import sample_by_label, minimise


def test_sample_deduplicates_by_doc_id(documents, table):
    docs_df = documents(
        [
            *((1, f"text {index:03}") for index in range(300)),
            (1, None),
            (2, None),
            (None, "no id"),
        ]
    )
    labels_df = table(
        "doc_id bigint, toxic int",
        *({"doc_id": i, "toxic": t} for i, t in [(1, 0), (1, 1), (2, 0)]),
        {},
    )
    sample_df = sample_by_label(docs_df, labels_df, "toxic", per_label=5).select(
        "label", "text", "weight"
    )
    assert sorted(map(tuple, sample_df.collect())) == [
        (0, None, 1.0),
        (1, "text 299", 1.0),
    ]


def test_sample_weights_sum_to_labelled_id_count(documents, table):
    labels_df = table(
        "doc_id bigint, toxic int",
        *({"doc_id": i, "toxic": int(i < 4)} for i in range(54)),
    )
    sample_df = sample_by_label(
        documents(map(str, range(54))), labels_df, "toxic", per_label=10
    )
    assert sorted(
        map(tuple, sample_df.groupBy("label", "weight").count().collect())
    ) == [(0, 5.0, 10), (1, 1.0, 4)]


def test_sample_supports_high_cardinality_labels(documents, table):
    labels_df = table(
        "doc_id bigint, toxic int",
        *({"doc_id": i, "toxic": i % 150} for i in range(300)),
    )
    assert (
        sample_by_label(
            documents(map(str, range(300))), labels_df, "toxic", per_label=1
        ).count()
        == 150
    )


def test_gradient_descent_converges_to_distant_minimum():
    solution = minimise(
        lambda values: values - [2000, -3, 0.5],
        np.zeros(3),
        np.array([-np.inf, -1, 0]),
        tolerance=1e-6,
    )
    assert solution == pytest.approx([2000, -1, 0.5], abs=0.02)
