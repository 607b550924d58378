"""Prepare LLM training data: filter toxic, duplicate and contaminated documents, redact PII, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Each result is materialized
as Parquet on shared storage and read back by the next stage, so executor loss never recomputes an earlier stage.

All stages except the last preserve the columns of ``docs``, whatever their names. Null or empty text passes every
filter and produces no tokens. Long texts are not truncated, IDs may be null, and empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from skyframe.llm import bpe, decontamination, jaccard, personal_data, tables, toxicity
from skyframe.llm.rows import temp_column_name
from skyframe.workspace import materialize, scratch

TOKENIZER = "word_bpe_49k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents in ``sf_dir`` and keep only documents classified as clean."""
    model = toxicity.fit(
        tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the smallest ID per group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. If ``n_chars`` is present, recompute it for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return personal_data.redact(docs)
    hash_col = temp_column_name()
    redacted_df = personal_data.redact(docs.withColumn(hash_col, xxhash64("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(xxhash64("text") == col(hash_col), col("n_chars")).otherwise(length)
    return redacted_df.withColumn("n_chars", n_chars).drop(hash_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, ``n_tokens`` and ``decoded`` (the text decoded from the IDs).

    Existing columns with these names are overwritten.
    """
    return bpe.round_trip(docs, tables.tokenizer_path(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each intermediate table is deleted once the next is written."""
    docs, (*filters, (_, final_stage)) = tables.read(spark, sf_dir, "documents"), STAGES
    with ExitStack() as stack:
        for _, stage in filters:
            with stack.pop_all():
                docs = stack.enter_context(scratch(spark))(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
