"""Tests for the report queries on sample tables and for every operator on edge-case inputs."""

import hashlib
import struct

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from skyframe.llm import (
    bpe,
    jaccard,
    licences,
    personal_data,
    quality,
    queries,
    toxicity,
    urls,
)
from skyframe.llm.crf import LineModel
from skyframe.llm.decontamination import find_leaks
from skyframe.llm.substrings import remove_repeated_passages
from skyframe.llm.tables import tokenizer_path
from skyframe.llm.token_counts import count_tokens
from skyframe.session import run_concurrently
from tests.llm.corpora import collect_sorted_by_id
from tests.llm.test_personal_data import seed_spans
from tests.support import assert_same_rows, read_rows

LENIENT_MODEL = toxicity.SeverityModel(
    np.zeros(0, np.int64), np.zeros(0), np.arange(2), np.ones(1)
)
OPERATORS = {
    "substrings": remove_repeated_passages,
    "personal_data": lambda df: personal_data.find(df, passes=1),
    "token_counts": lambda df: count_tokens(df, tokenizer_path("byte_bpe_50k.json")),
    "bpe": lambda df: bpe.encode(df, tokenizer_path("word_bpe_49k.json")),
    "jaccard": jaccard.link_similar,
    "urls": lambda df: urls.classify_urls(df, queries.URL_RULES),
    "quality": lambda df: quality.assess(df, LineModel(np.zeros(100), 1.0)),
    "licences": licences.scan,
    "leaks": lambda df: find_leaks(df, df.withColumn("item_id", col("doc_id"))),
    "toxicity": lambda df: toxicity.grade(df, LENIENT_MODEL),
}
INTERNAL_COLUMN_NAMES = "id key content value words terms tokens class_id root kind start address blocked count col pos".split()
RESULT_COLUMN_NAMES = "N_WORDS removed spans n_tokens component_id host verdict kept labels leaks toxic".split()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_handles_nulls_duplicates_column_collisions_and_empty_input(
    table, operator
):
    # The email address is synthetic test data.
    row = {
        "doc_id": 1,
        "text": "write to a@b.org under the MIT License",
        "url": "http://a.org/",
    }
    input_df = table(
        "doc_id bigint, text string, url string", row, row, {**row, "doc_id": None}, {}
    )
    input_df = input_df.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES}
    )
    result, empty_result = run_concurrently(
        input_df.sparkSession,
        *(lambda df=df: operator(df).toArrow() for df in (input_df, input_df.limit(0))),
    )
    assert (result.num_rows, empty_result.num_rows, empty_result.column_names) == (
        4,
        0,
        result.column_names,
    )
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    assert all(
        result[name].to_pylist() == ["mine"] * 4 for name in INTERNAL_COLUMN_NAMES
    )
    first, duplicate = (
        result_row for result_row in result.to_pylist() if result_row["doc_id"] == 1
    )
    assert first == duplicate and first.items() >= row.items()


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.jaccard_join,
        queries.filter_interactions,
        queries.phrase_collocations,
    ],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "labels"):
            conn.read_parquet(f"{larger_sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(queries.load_reference_sql(query)))
    assert_same_rows(query(spark, larger_sample_dir), expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            tokenizer.decode(ids, False).encode()
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_personal_data_digests_match_seed_spans(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    result = collect_sorted_by_id(queries.personal_data_spans(spark, sample_dir))
    assert len(result) == len(texts) and any(row["n_email"] for row in result)
    for row in result:
        seeds = [
            "{kind}:{start}:{end}".format(**span)
            for span in seed_spans(texts[row["doc_id"]])
        ]
        assert row["base_sha256"] == sha256(",".join(seeds).encode()) and set(
            seeds
        ) <= set(row["spans"].split(","))
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            seeds
        )


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for row in read_rows(sample_dir, "documents"):
        n_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False).ids)
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 512)
        )
    assert_same_rows(
        queries.token_counts(spark, sample_dir).drop("fitting_chars"), expected
    )


@pytest.mark.parametrize(
    ("query", "source", "holds"),
    [
        (
            queries.url_verdicts,
            "pages",
            lambda row: row.verdict == queries.URL_RULES.get(row.rule, row.verdict),
        ),
        (
            queries.quality_rules,
            "documents",
            lambda row: not (row.kept and row.base_failed),
        ),
        (
            queries.benchmark_leaks,
            "documents",
            lambda row: row.contaminated == (row.similarity >= 0.75),
        ),
        (
            queries.toxicity_grades,
            "documents",
            lambda row: row.toxic == (row.grade > 0),
        ),
    ],
)
def test_reports_have_one_consistent_row_per_input_row(
    spark, sample_dir, query, source, holds
):
    report_df = query(spark, sample_dir)
    rows = report_df.collect()
    assert sorted(row[0] for row in rows) == sorted(
        row[report_df.columns[0]] for row in read_rows(sample_dir, source)
    )
    assert all(map(holds, rows))
