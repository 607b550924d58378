"""Test PII detection and redaction against Python regex references. All names, numbers and secrets are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from skyframe.llm import personal_data, tables
from skyframe.llm.spans import contains_any
from tests.conftest import get_sample_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def seed_spans(text):
    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def get_discovered_identifiers(row):
    return [
        row["text"][span["start"] : span["end"]]
        for span in row["spans"]
        if span["kind"] == "identifier"
    ]


def test_seed_spans_match_reference_patterns(documents):
    fragments = [*"a_.@-+ (),\n😀é1", "a@b.c", "255", "256", "007", "1.2.", "10.0.0.1"]
    fragments += ["4111 1111 1111 1111", "+44 20 7946"]
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + ["a@b.c_d@e.f", "+4222222222222"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    result = collect_sorted_by_id(personal_data.find(documents(texts), passes=1))
    actual = [
        [span for span in row["spans"] if span["kind"] != "identifier"]
        for row in result
    ]
    assert actual == list(map(seed_spans, texts))
    assert {span["kind"] for spans in actual for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_confidence_propagates_from_seeds_through_context_patterns(documents):
    texts = [f"reach me at: user{n}@example.org" for n in range(40)]
    texts += [f"reach me at: k{n}00x77" for n in range(8)]
    texts += [f"badge k{n}00x77" for n in range(8)] + ["badge z9z9z9z9"]
    texts += [f"build 20{n}4r5" for n in range(30)] + [
        "build k100x77",
        "password=hunter2222",
    ]
    one_pass, two_passes = (
        collect_sorted_by_id(personal_data.find(documents(texts), passes=passes))
        for passes in (1, 2)
    )
    first_pass_identifiers = {f"k{n}00x77" for n in range(8)} | {"hunter2222"}
    assert {
        value for row in one_pass for value in get_discovered_identifiers(row)
    } == first_pass_identifiers
    assert {
        value for row in two_passes for value in get_discovered_identifiers(row)
    } == first_pass_identifiers | {"z9z9z9z9"}


def test_redact_handles_edge_case_and_long_texts(documents, table):
    clean_texts = [
        None,
        "",
        generate_prose(1, 30),
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
    ]
    expected_redactions = {
        "😀 a@b.org, 10.0.0.1 é": "😀 [EMAIL], [IP] é",
        "+4222222222222 and staff-77421": "[PHONE] and [IDENTIFIER]",
        "请用token=abc123def登录": "请用token=[IDENTIFIER]登录",
        "x@" + "y." * 50_000 + "z": "[EMAIL]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    rows = [
        *enumerate([*clean_texts, *expected_redactions]),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    result = collect_sorted_by_id(
        personal_data.redact(
            documents(rows), table("value string", {"value": "staff-77421"}), passes=1
        )
    )
    assert [row["text"] for row in result] == [
        *clean_texts,
        *expected_redactions.values(),
        "[EMAIL]",
        "[EMAIL]",
    ]


def reference_bootstrap(pairs):
    """Return the (context, value) pairs flagged by pure-Python bootstrapping, excluding the seed emails."""
    confidence = {value: 1.0 for _, value in pairs if "@example" in value}
    while True:
        scores = {}
        for context in {context for context, _ in pairs}:
            values = [value for pair_context, value in pairs if pair_context == context]
            candidates = {value for value in values if not value.isalpha()}
            score = sum(confidence.get(v, 0) for v in candidates) / (
                len(candidates) + sum(map(str.isalpha, values)) + 1
            )
            if score >= 0.7 and len(candidates & confidence.keys()) >= 3:
                scores[context] = score
        flagged = {
            (context, value)
            for context, value in pairs
            if context in scores and not value.isalpha()
        }
        if all(value in confidence for _, value in flagged):
            return {pair for pair in flagged if "@example" not in pair[1]}
        for _, value in flagged:
            error_probability = math.prod(
                1 - scores[context]
                for context, pair_value in flagged
                if pair_value == value
            )
            confidence[value] = max(confidence.get(value, 0), 1 - error_probability)


def test_discovered_spans_match_reference_bootstrap_and_ground_truth(documents):
    emails = [f"u{n}@example.org" for n in range(90)]
    handles = [f"@{generate_prose(n, 1)}_only" for n in range(10)]
    # Each context shares most identifiers with the previous one, so confidence takes five passes to reach the last.
    identifiers = [*handles, "k1", "k2", "k3", "k4"]
    expected_pairs = [("contact", value) for value in handles]
    expected_pairs += [
        (context, value)
        for n, context in enumerate(["user", "login", "badge", "member"])
        for value in identifiers[: 11 + n]
    ]
    other_pairs = [("contact", value) for value in [*emails, "us"]] + [
        ("the", value) for value in emails[:30]
    ]
    other_pairs += [
        ("the", word)
        for word in [*generate_prose(1, 40).split(), "COVID-19", "1914-1918"]
    ] + [("room", "k1")]
    pairs = expected_pairs + other_pairs
    result = collect_sorted_by_id(
        personal_data.find(documents(f"{context} {value}" for context, value in pairs))
    )
    assert (
        {pair for pair, row in zip(pairs, result) if get_discovered_identifiers(row)}
        == reference_bootstrap(pairs)
        == set(expected_pairs)
    )


def test_non_pii_sentences_are_not_redacted_in_corpus_with_many_seeds(spark, documents):
    sentences = [
        "the COVID-19 pandemic",
        "born in 1914-1918 and",
        "as of 2024-03-05 the",
        "a 32-bit and 64-bit of",
    ]
    corpus_df = tables.read(spark, get_sample_dir("sf0.1"), "documents").select(
        "doc_id", "text"
    )
    redacted_df = personal_data.redact(
        corpus_df.union(documents(enumerate(sentences, -len(sentences))))
    )
    assert [
        row["text"]
        for row in collect_sorted_by_id(redacted_df.filter(col("doc_id") < 0))
    ] == sentences


def test_redacts_known_value_even_if_alphabetic(documents, table):
    known_values_df = table("value string", {"value": "Zoë"}, {"value": None})
    result = collect_sorted_by_id(
        personal_data.redact(documents(["Ask Zoë.", "Zoëtrope", None]), known_values_df)
    )
    assert [row["text"] for row in result] == ["Ask [IDENTIFIER].", "Zoëtrope", None]


def test_extract_passages_keeps_only_runs_of_lines_with_identifier_characters(
    documents,
):
    text = "😀 plain\na@b.c\r\u2028x\nk1\n\nplain\n_"
    passages_df = personal_data._extract_passages(
        documents([text, "plain\n", "", None]), personal_data._UNUSUAL
    )
    assert sorted(passages_df.collect()) == [
        (0, text.index(passage), passage) for passage in ("a@b.c\r\u2028x\nk1\n", "_")
    ]


def test_span_offsets_are_correct_for_multiline_texts_and_edge_case_rows(
    spark, documents
):
    multiline_text = "\n😀 plain\r\na@b.c\nplain\n\né 10.0.0.1\npassword=\nhunter2222\n"
    rows = [
        (1, multiline_text),
        (1, multiline_text),
        (1, "plain"),
        (None, multiline_text),
        (None, None),
        (2, ""),
        (3, "\n"),
    ]
    rows += [(4, "a@b.c\n" * 5000), (5, "a@b.c\nplain\n" * 5000)]
    # Deliberately invalid UTF-8: truncated multibyte sequences precede the newline and the IP address.
    malformed_df = spark.range(6, 7).withColumn(
        "text", lit(b"\xe2\x82\n\xf01.2.3.4").cast("string")
    )
    actual = (
        personal_data.find(documents(rows).union(malformed_df))
        .select("doc_id", "spans")
        .collect()
    )
    expected = [
        (doc_id, tuple(tuple(span.values()) for span in seed_spans(text)))
        for doc_id, text in rows
    ]
    assert Counter((doc_id, tuple(spans)) for doc_id, spans in actual) == Counter(
        [*expected, (6, ((3, 10, "ip"),))]
    )


@pytest.mark.parametrize("n_needles", [1, 9, 100])
def test_contains_any_matches_individual_substring_searches(documents, n_needles):
    rng = random.Random(n_needles)
    characters = 'ab .-^&[]\\|(*"\x00\té😀'
    needles = [
        "".join(rng.choices(characters, k=rng.randint(2, 4))) for _ in range(n_needles)
    ]
    texts = ["", *needles, *("".join(rng.choices(characters, k=8)) for _ in range(500))]
    result = collect_sorted_by_id(
        documents([None, *texts]).withColumn(
            "holds", contains_any(col("text"), needles)
        )
    )
    assert [row["holds"] for row in result] == [
        None,
        *(any(needle in text for needle in needles) for text in texts),
    ]


def test_context_counts_are_exact_with_single_prefix_prefilter(
    documents, table, capsys
):
    patterns = [
        f"key{first}{second}: "
        for first in "abcdefghijklmnop"
        for second in "abcdefghijklmnop"
    ]
    contexts_df = table(
        "pattern string",
        *({"pattern": pattern} for pattern in [*patterns, "my keyab: ", '" end']),
    )
    prefixes = personal_data._prefilter_substrings(contexts_df)
    assert prefixes == sorted({'" en', *(pattern[:4] for pattern in patterns)})
    texts = [
        "My KEYab: word\nplain\nmy\nkeyab: keypp: word",
        'keyab: \nword" end\n" end',
        "keyab: k1",
        "",
        None,
    ]
    matches_df = personal_data._find_plain_word_matches(
        documents(texts).select("text"), contexts_df, prefixes
    )
    assert Counter(row.pattern for row in matches_df.collect()) == {
        "keyab: ": 2,
        "my keyab: ": 1,
        "keypp: ": 1,
        '" end': 1,
    }
    matches_df.explain()
    assert "exists(" not in capsys.readouterr().out
