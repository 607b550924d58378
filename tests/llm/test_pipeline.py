"""Test that every pipeline stage is applied. The toxic term, email address and benchmark item are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyframe.llm import tables
from skyframe.session import run_concurrently
from tests.llm.corpora import collect_sorted_by_id, replace_random_words, generate_prose

ITEM = generate_prose(100, 30)
LONG = generate_prose(101, 50_000)
CLEAN_TEXTS = [*(generate_prose(seed, 40) for seed in range(20)), None, "", LONG]
TOXIC_TEXTS = [f"{generate_prose(seed, 40)} wozzle" for seed in range(20, 40)]
PII_TEXT = f"{generate_prose(102, 20)} someone@example.org"


@pytest.fixture
def folder(tmp_path) -> str:
    texts = [
        *CLEAN_TEXTS,
        PII_TEXT,
        *TOXIC_TEXTS,
        CLEAN_TEXTS[0],
        replace_random_words(LONG, 1, 100),
        f"{generate_prose(103, 50)} {ITEM}",
    ]
    rows = [*enumerate(texts), (0, CLEAN_TEXTS[0]), (None, "a text without an id")]
    records_by_table = {
        "documents": [
            {"doc_id": i, "text": text, "n_chars": -1, "toxic": "a", "spans": "b"}
            for i, text in rows
        ],
        "labels": [
            {"doc_id": i, "toxic": int(text in TOXIC_TEXTS)}
            for i, text in enumerate(texts)
            if i % 3
        ],
        "benchmark": [{"item_id": 0, "text": ITEM}],
    }
    for name, records in records_by_table.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_pipeline_filters_redacts_and_tokenizes_documents(spark, folder):
    result = collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    redacted = f"{generate_prose(102, 20)} [EMAIL]"
    assert [row["text"] for row in result] == [
        *CLEAN_TEXTS,
        redacted,
        "a text without an id",
    ]
    assert [row["doc_id"] for row in result] == [*range(len(CLEAN_TEXTS) + 1), None]
    assert [row["n_chars"] for row in result] == [-1] * len(CLEAN_TEXTS) + [
        len(redacted),
        -1,
    ]
    assert (
        list(result[0])
        == "doc_id text n_chars toxic spans token_ids n_tokens decoded".split()
    )
    assert all(
        (row["toxic"], row["spans"], row["n_tokens"] > 0)
        == ("a", "b", bool(row["text"]))
        for row in result
    )


def test_all_stages_handle_empty_input(spark, folder):
    empty_df = tables.read(spark, folder, "documents").limit(0)
    jobs = (
        lambda stage=stage: stage(spark, empty_df, folder).count()
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(spark, *jobs) == [0] * 5


def test_encode_overwrites_existing_output_columns(spark, folder):
    docs_df = tables.read(spark, folder, "documents").filter("doc_id = 1")
    (row,) = corpus_pipeline.encode(
        spark, docs_df.selectExpr("*", "'mine' AS n_tokens", "0 AS decoded"), folder
    ).collect()
    assert row.n_tokens == len(row.token_ids) and isinstance(row.decoded, str)


def test_at_most_two_stage_outputs_are_stored_at_once(spark, folder, monkeypatch):
    input_files = []

    def passthrough_stage(spark, docs_df, sf_dir):
        assert not any(file.exists() for file in input_files[1:])
        input_files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", passthrough_stage)] * 5)
    assert (
        corpus_pipeline.run(spark, folder).count()
        == tables.read(spark, folder, "documents").count()
    )
    assert [file.exists() for file in input_files] == [True] + [False] * 4
