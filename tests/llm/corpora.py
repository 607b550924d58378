"""Synthetic text data and helpers for tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\0 a a\0\0",
    "  leading and trailing  \n\n",
    "no\xa0break \xa0 wide\u3000 \u2003\n space\x85 \x1c x",
    "ÀÉÎ straße İstanbul ΟΔΟΣ e\u0301 \u0301x 東京、大阪 😀👍🏽 ½ ٣",
    "we're they've it'll don't I'M 'tis ''re",
    "x<|endoftext|>y  <|endoftext|> .<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "a" * 700 + " " * 300 + "=" * 333 + "1234567890" * 9,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate a text of random pseudo-words, so that texts with different seeds share no phrases."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices("bdfgklmnprstvz", k=3) + choices("aeiou", k=2))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    """Generate short random texts from fragments that exercise tokenizer edge cases."""
    fragments = [
        *"aaeehlnrstv  \n\t'.=1é東😀\xa0\u2003\u0301",
        "the",
        "ing",
        "'re",
        "<|endoftext|>",
        "A",
        "Σ",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``key``, nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key] or 0)
    )
