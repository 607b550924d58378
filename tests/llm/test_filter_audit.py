"""Test the filter audit against a pure-Python reference that runs every filter permutation."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, upper

from skyframe.llm.filter_audit import FilterAudit, Repeats
from skyframe.llm.queries import text_filters
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, words_of
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, source string"


def get_failed_filters(row, rows):
    text = row["text"] or ""
    words = words_of(row["text"])
    same_text_ids = [
        other["doc_id"]
        for other in rows
        if (other["text"] or "") == text and other["doc_id"] is not None
    ]
    failure_flags = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        row["doc_id"] is not None and min(same_text_ids) < row["doc_id"],
    )
    return set(itertools.compress("ABCDE", failure_flags))


def audit_all_permutations(rows, labelled_id_sets):
    filter_results = [
        (row["source"] or "", row["doc_id"], get_failed_filters(row, rows))
        for row in rows
    ]
    steps, shapley = [], Counter()
    for source, order in itertools.product(
        {source for source, *_ in filter_results}, itertools.permutations("ABCDE")
    ):
        remaining = source_docs = [
            (doc_id, failed)
            for doc_source, doc_id, failed in filter_results
            if doc_source == source
        ]
        for step, name in enumerate(order, 1):
            removed = [doc_id for doc_id, failed in remaining if name in failed]
            remaining = [
                (doc_id, failed) for doc_id, failed in remaining if name not in failed
            ]
            failing = [failed for _, failed in source_docs if name in failed]
            removed_per_label = (
                sum(doc_id in ids for doc_id in removed) for ids in labelled_id_sets
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                failing.count({name}),
                *removed_per_label,
            )
            steps.append((source, list(order), step, name, *counts))
            shapley[source, name] += len(removed)
    return [(*step, shapley[step[0], step[3]]) for step in steps]


def test_report_matches_reference_for_all_filter_permutations(table):
    rng = random.Random(3)
    boundary_texts = [
        generate_prose(1, 49),
        generate_prose(1, 50),
        f"{generate_prose(2, 65)} {generate_prose(2, 35)}",
        f"{generate_prose(2, 64)} {generate_prose(2, 36)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "A" + "é" * 19,
        "A" + "é" * 18,
        "É" * 9,
        generate_prose(3, 100_000),
    ]
    for seed in range(120):
        text = " ".join(
            [generate_prose(seed % 5, rng.choice([10, 60]))] * rng.choice([1, 2])
        )
        texts.append(rng.choice([text, text.upper()]) + rng.choice(["", " |"]))
    rows = [
        {"doc_id": i - 5, "text": t, "source": rng.choice(["hot", "hot", "", None])}
        for i, t in enumerate(texts)
    ]
    rows += [
        rows[14],
        rows[40],
        {**rows[40], "doc_id": None},
        {**rows[41], "text": "shares an id"},
    ]
    rows.append({"doc_id": 999, "text": generate_prose(999, 80), "source": "spotless"})
    ids_by_label = {
        "good": [*range(0, 130, 2), 36, None],
        "toxic": [*range(0, 130, 7), 5000],
    }

    conflicting_columns = {
        name: lit("mine")
        for name in ("id", "part", "prefix", "bit", "found0", "count", "kept")
    }
    audit = FilterAudit.of(
        table(SCHEMA, *rows).withColumns(conflicting_columns).repartition(3),
        text_filters(),
        "source",
    )
    label_dfs = {
        name: table("doc_id bigint", *({"doc_id": i} for i in ids))
        for name, ids in ids_by_label.items()
    }
    assert_same_rows(
        audit.report(label_dfs),
        audit_all_permutations(
            rows, [set(ids) - {None} for ids in ids_by_label.values()]
        ),
    )
    assert len({frozenset(get_failed_filters(row, rows)) for row in rows}) >= 28


def test_custom_filters_report_retained_and_removed_rows(table):
    rows = [
        (1, "a", "x"),
        (2, "a", "x"),
        (3, "long text", "y"),
        (4, "long text", None),
        (5, None, "x"),
        (6, None, "y"),
    ]
    docs_df = table(
        SCHEMA, *(dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    )
    filters = {"short": length("text") < 5, "copy": Repeats(col("text"))}
    audit = FilterAudit.of(docs_df, filters, upper("source"))
    assert_same_rows(audit.survivors(["short", "copy"]), [(3, "Y"), (5, "X"), (6, "Y")])
    assert_same_rows(audit.removals("copy"), [(2, "X"), (4, "")])
    assert_same_rows(audit.removals("copy", after=["short"]), [(4, "")])
    shapley_df = (
        audit.report().filter("part = 'X'").select("filter", "shapley").distinct()
    )
    assert_same_rows(shapley_df, [("short", 3), ("copy", 1)])


def test_empty_input_returns_empty_report_and_empty_filters_raise(table):
    empty_df = table(SCHEMA)
    report_df = FilterAudit.of(empty_df, text_filters(), "source").report(
        {"good": empty_df}
    )
    assert report_df.isEmpty() and report_df.columns[-2:] == ["good_lost", "shapley"]
    with pytest.raises(ValueError, match="from 1 to"):
        FilterAudit.of(empty_df, {}, "source")


def test_joins_shuffle_ids_before_exploding(table, capsys):
    FilterAudit.of(
        table(SCHEMA, {"doc_id": 1}), text_filters(), "source"
    ).report().explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        plan.count("Join type: LeftAnti") == 5
        and "LeftSemi" in plan
        and "Broadcast" not in plan
    )
    assert not any(
        "text#" in columns or re.search(r"\bid#.*prefix#", columns)
        for columns in exchange_inputs
    )
