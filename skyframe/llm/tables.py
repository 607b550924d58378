"""The input tables of a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyframe import storage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``{name}.parquet`` from ``data_dir``.

    - ``documents``: ``doc_id``, ``text`` and any other columns.
    - ``labels``: ``doc_id`` with ``quality`` and ``toxic``, each 0 or 1, for a subset of the documents.
    - ``benchmark``: ``item_id`` and ``text`` of evaluation items that must be excluded from training data.
    - ``pages``: ``page_id`` and ``url``.
    """
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
