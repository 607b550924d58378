"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest

from skyframe.llm import substrings
from skyframe.llm.substrings import remove_repeated_passages
from skyframe.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    words_of,
)


def reference_deduplicate_passages(texts, window):
    seen = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


def test_matches_reference_implementation(documents):
    rng = random.Random(1)
    vocabulary = [
        "a",
        "A",
        "é",
        "eightlet",
        "eightlet1",
        "x" * 16,
        "x" * 17,
        "x" * 16 + "y",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(150)]
        + EDGE_CASE_TEXTS
    )
    rows = list(enumerate(texts, -40))
    result = collect_sorted_by_id(
        remove_repeated_passages(
            documents(rng.sample(rows, len(rows))).repartition(5), window=4
        )
    )
    assert [words_of(row["kept_text"]) for row in result] == list(
        reference_deduplicate_passages(texts, 4)
    )
    assert [row["n_words"] for row in result] == [len(words_of(text)) for text in texts]
    assert all(
        row["n_words"] - row["n_removed"] == len(words_of(row["kept_text"]))
        for row in result
    )


def test_merges_adjacent_windows_and_preserves_whitespace(documents):
    result = collect_sorted_by_id(
        remove_repeated_passages(
            documents(["a b c", "d e f", "x\n\na b c d e f y\tz a b c"]), window=3
        )
    )
    assert result[2]["removed"] == [{"start": 1, "end": 7}, {"start": 9, "end": 12}]
    assert [row["kept_text"] for row in result] == ["a b c", "d e f", "x\n\ny\tz "]


def test_handles_long_text_and_many_duplicates(documents):
    passage = generate_prose(1, 60)
    result = collect_sorted_by_id(
        remove_repeated_passages(
            documents([passage] * 500 + [f"{generate_prose(2, 200_000)} {passage}"])
        )
    )
    assert [row["n_removed"] for row in result] == [0] + [60] * 500


def test_handles_duplicate_rows_and_shared_or_null_ids(documents):
    text_a = generate_prose(1, 20)
    text_b = generate_prose(2, 20)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_b} left"),
        (2, f"{text_b} right"),
        (None, text_a),
        (None, None),
    ]
    result = collect_sorted_by_id(
        remove_repeated_passages(documents(rows).repartition(3))
    )
    removed_counts = [
        sorted(row["n_removed"] for row in result if row["doc_id"] == doc_id)
        for doc_id in (1, 2, None)
    ]
    assert removed_counts == [[0, 0], [0, 20], [0, 20]]


def test_hot_key_is_deduplicated_incrementally(monkeypatch):
    monkeypatch.setattr(substrings, "_RECORDS_AT_ONCE", 1)
    batches = (np.array([[7], [doc_id], [0], [3]]) for doc_id in (5, 9, 2, 8))
    assert [
        duplicates.columns[0].tolist()
        for duplicates in substrings._find_duplicates(batches)
    ] == [[], [9], [5], [8]]


def test_words_that_collide_under_xor_folding_are_not_duplicates(documents):
    result = collect_sorted_by_id(
        remove_repeated_passages(
            documents(["4wsjlbca997999zz " * 20, "dac8ctybwpppsoko " * 20])
        )
    )
    assert [row["n_removed"] for row in result] == [0, 0]


@pytest.mark.parametrize("threshold", ["-1", "1g"])
def test_texts_are_shuffled_once_regardless_of_broadcast_threshold(
    spark, documents, capsys, threshold
):
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        remove_repeated_passages(documents([generate_prose(1, 30)] * 2)).explain(
            "formatted"
        )
    plan = capsys.readouterr().out
    assert (
        "Broadcast" not in plan
        and len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1
    )
