"""Tests for URL rule matching, and for the language models against a reference implementation. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from skyframe.llm import urls
from skyframe.llm.queries import URL_RULES
from tests.llm.corpora import collect_sorted_by_id


@pytest.fixture
def judged(table):
    def classify(addresses, rules):
        pages_df = table(
            "page_id int, url string",
            *({"page_id": i, "url": url} for i, url in enumerate(addresses)),
        )
        return collect_sorted_by_id(urls.classify_urls(pages_df, rules), "page_id")

    return classify


def mean_log_likelihood(training_addresses, address, order=4):
    def extract_ngrams(text):
        padded = "?" * order + text + "#"
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for context, character in (
        ngram for text in training_addresses for ngram in extract_ngrams(text)
    ):
        for length in range(order + 1):
            next_char_counts[context[order - length :]][character] += 1
    total = 0
    for context, character in extract_ngrams(address):
        probability = 1 / 256
        for counts in filter(
            None,
            (
                next_char_counts[context[order - length :]]
                for length in range(order + 1)
            ),
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / len(extract_ngrams(address))


def test_parses_host_and_path_and_applies_longest_matching_rule(judged):
    expected = {
        "https://WWW.Example.ORG/es/A?x=/#y": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
        ),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://org/": ("org", "/", "org/"),
        "http://a.org?x=/es/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "://É.com/de/\n😀://b": ("É.com", "/de/\n😀://b", "com/de/"),
        "http://a.com/fr/" + "x" * 50_000: ("a.com", "/fr/" + "x" * 50_000, "com/fr/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result = judged(expected, URL_RULES)
    assert [(row["host"], row["path"], row["rule"]) for row in result] == list(
        expected.values()
    )
    assert [row["verdict"] for row in result] == [
        URL_RULES.get(rule, "allow") for *_, rule in expected.values()
    ]


def test_language_models_classify_hosts_without_matching_rule(judged, monkeypatch):
    monkeypatch.setattr(urls, "_BROADCAST_GRAMS", 50)
    rng = random.Random(3)

    def generate_addresses(words, domain, count):
        return [
            f"{'-'.join(rng.sample(words, 2))}.{domain}/{rng.randrange(10**4)}"
            for _ in range(count)
        ]

    spam_words = ["casino", "pills", "jackpot", "bonus"]
    benign_words = ["library", "museum", "science", "garden"]
    blocked = generate_addresses(spam_words, "a", 100)
    allowed = generate_addresses(benign_words, "b", 100)
    unmatched = generate_addresses(spam_words, "c", 20) + generate_addresses(
        benign_words, "c", 20
    )
    result = judged(
        [f"http://{a}" for a in unmatched + blocked + allowed + allowed],
        {"a/": "block", "b/": "allow"},
    )
    assert [row["verdict"] for row in result[:40]] == ["block"] * 20 + ["allow"] * 20
    for row, address in zip(result, unmatched):
        expected_log_ratio = mean_log_likelihood(
            set(blocked), address
        ) - mean_log_likelihood(set(allowed), address)
        assert row["log_ratio"] == pytest.approx(expected_log_ratio, abs=1e-8)


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(table):
    pages_df = table("url string", {"url": "http://a.org/bc"})
    for rules in (
        {"a.org/": urls.ALLOW, "org/bc": urls.BLOCK},
        {"a.org/": urls.BLOCK, "org/bc": urls.ALLOW},
    ):
        assert urls.classify_urls(pages_df, rules).first().verdict == urls.BLOCK
