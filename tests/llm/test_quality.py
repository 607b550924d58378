"""Test text statistics against pure Python, and the line-level CRF against brute force and held-out labels."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from skyframe.llm import crf, quality, tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    words_of,
)


def statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_reference_and_only_rules_reject_without_labels(
    documents, table
):
    rng = random.Random(4)
    phrase = generate_prose(9, 5)
    texts = EDGE_CASE_TEXTS + [
        generate_prose(1, 9),
        generate_prose(1, 10),
        f"{phrase} {generate_prose(2, 40)} {phrase}",
        f"{phrase} {generate_prose(2, 39)} {phrase}",
    ]
    texts += [
        "".join(
            rng.choices(["a ", "é ", "<#> ", "\n", "\r", "😀"], k=rng.randint(0, 90))
        )
        for _ in range(400)
    ]
    texts.append(generate_prose(3, 100_000).replace("a ", "a\n"))
    docs_df = documents(texts)
    result = collect_sorted_by_id(
        quality.assess(
            docs_df,
            quality.fit(docs_df, table("doc_id bigint, quality int", {"doc_id": 3})),
        )
    )
    assert [{name: row[name] for name in statistics("")} for row in result] == list(
        map(statistics, texts)
    )
    assert all(row["kept"] != row["base_failed"] for row in result)


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    label_sequences = np.array(list(itertools.product([False, True], repeat=7)))
    switches = label_sequences[:, 1:] != label_sequences[:, :-1]
    for _ in range(50):
        model = crf.LineModel(rng.normal(0, 2, 7), rng.uniform(0, 3))
        potentials = np.exp(
            label_sequences @ model.weights - model.switch_cost * switches.sum(axis=1)
        )
        assert (
            model.decode(np.arange(7)[:, None], np.array([0, 7])).tolist()
            == label_sequences[potentials.argmax()].tolist()
        )
        content_probs, switch_probs = crf.marginals(
            model.weights[:, None], model.switch_cost
        )
        assert content_probs.ravel() == pytest.approx(
            potentials @ label_sequences / potentials.sum()
        )
        assert switch_probs.ravel() == pytest.approx(
            potentials @ switches / potentials.sum()
        )


def test_model_classifies_held_out_documents_and_flags_menu_as_boilerplate(
    spark, larger_sample_dir, documents
):
    corpus_df, labels_df = (
        tables.read(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    predictions = (
        quality.assess(corpus_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept
                for row in predictions
                if row.quality == 1 and not row.base_failed
            ]
        )
        >= 0.98
    )
    assert np.mean([row.kept for row in predictions if row.quality == 0]) <= 0.1

    menu = [generate_prose(seed, 30).replace(" ", " | ") for seed in (1, 2)]
    body = [generate_prose(seed, 60).capitalize() + "." for seed in (3, 4, 5)]
    (page,) = collect_sorted_by_id(
        quality.assess(documents(["\n".join([*menu, "", *body])]), model)
    )
    assert page["boilerplate_lines"] == [0, 1] and page["kept"]


def test_decode_resolves_ties_as_content():
    model = crf.LineModel(np.array([0.0, -2.0, 5.0]), switch_cost=1.0)
    line_features = np.array([[0], [2], [1], [2]])
    assert model.decode(line_features, np.array([0, 1, 4])).all()


def test_model_fitted_on_empty_input_labels_all_lines_as_content(documents, table):
    model = quality.fit(
        documents([]), table("doc_id bigint, quality int", {"doc_id": 1, "quality": 0})
    )
    assert (
        quality.assess(documents([generate_prose(1, 30)]), model).first().content_share
        == 1
    )
