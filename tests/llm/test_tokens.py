"""Tests for token counts and BPE encoding against the tokenizers library."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import array, col, lit
from tokenizers import Tokenizer

from skyframe.llm import bpe
from skyframe.llm.tables import tokenizer_path
from skyframe.llm.token_counts import count_tokens, longest_prefix, tokens_in_prefix
from skyframe.llm.vocabulary import TokenizerFile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    generate_fuzz_texts,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
LONG_TEXTS = [generate_prose(1, 50_000), "ab" * 10_000]


def get_reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_prefix_counts_match_encoding_each_prefix(documents):
    texts = EDGE_CASE_TEXTS + generate_fuzz_texts(1, 1500)
    result = collect_sorted_by_id(
        count_tokens(documents(texts), tokenizer_path(BYTES), limit=6, keep_table=True)
    )
    prefixes = [text[: end + 1] for text in texts for end in range(len(text or ""))]
    assert [n for row in result for n in row["prefix_tokens"]] == list(
        map(len, get_reference_token_ids(BYTES, prefixes))
    )
    for row in result:
        prefix_counts = [0, *row["prefix_tokens"]]
        assert (row["n_tokens"], row["over_limit"]) == (
            prefix_counts[-1],
            prefix_counts[-1] > 6,
        )
        assert row["fitting_chars"] == max(
            length for length, count in enumerate(prefix_counts) if count <= 6
        )
        assert row["n_bytes"] == len((row["text"] or "").encode())


def test_long_texts_are_counted_without_truncation(documents):
    result = collect_sorted_by_id(
        count_tokens(documents(LONG_TEXTS), tokenizer_path(BYTES))
    )
    assert [row["n_tokens"] for row in result] == list(
        map(len, get_reference_token_ids(BYTES, LONG_TEXTS))
    )


def test_token_budget_lookups_use_prefix_counts(documents):
    counts_df = count_tokens(
        documents(["Hello world again", None]), tokenizer_path(BYTES), keep_table=True
    )
    prefix_counts = col("prefix_tokens")
    result_df = counts_df.select(
        "doc_id",
        array(*(tokens_in_prefix(prefix_counts, lit(n)) for n in (0, 5, 11, 99))).alias(
            "counts"
        ),
        array(*(longest_prefix(prefix_counts, lit(n)) for n in (0, 1, 2, 99))).alias(
            "lengths"
        ),
    )
    assert [
        (row["counts"], row["lengths"]) for row in collect_sorted_by_id(result_df)
    ] == [
        ([0, 1, 2, 3], [0, 5, 11, 17]),
        ([0, 0, 0, 0], [0, 0, 0, 0]),
    ]


def test_prefix_counts_reject_normalising_tokenizer(documents):
    with pytest.raises(ValueError, match="as it is"):
        count_tokens(documents([]), tokenizer_path(WORDS))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encode_and_decode_match_reference_tokenizer(documents, name):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS + generate_fuzz_texts(2, 3000)
    path = tokenizer_path(name)
    result = collect_sorted_by_id(bpe.decode(bpe.encode(documents(texts), path), path))
    expected = get_reference_token_ids(name, [text or "" for text in texts])
    assert [row["token_ids"] for row in result] == expected
    assert [row["decoded"] for row in result] == Tokenizer.from_file(path).decode_batch(
        expected, False
    )


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(table):
    partial_char_ids = get_reference_token_ids(BYTES, ["😀"])[0][:1]
    id_lists = [None, [None, -5, 64, 10**9], partial_char_ids]
    df = table(
        "doc_id int, token_ids array<int>",
        *({"doc_id": i, "token_ids": ids} for i, ids in enumerate(id_lists)),
    )
    assert [
        row["decoded"]
        for row in collect_sorted_by_id(bpe.decode(df, tokenizer_path(BYTES)))
    ] == ["", "a", "\ufffd"]


def test_shared_prefix_is_encoded_once():
    vocabulary = TokenizerFile(tokenizer_path(BYTES)).vocabulary
    vocabulary.extend = Mock(wraps=vocabulary.extend)
    words = [b"international", b"internet", b"interval"]
    assert sorted(dict(bpe._walk_trie(vocabulary, bpe._build_trie(words)))) == words
    assert vocabulary.extend.call_count == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )
