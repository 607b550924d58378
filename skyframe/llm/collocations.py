"""Collocation mining: find phrases whose words are strongly associated across every split point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    split,
    xxhash64,
)

from skyframe.llm.phrase_counts import count_phrases
from skyframe.operators.relational import look_up, never_broadcast
from skyframe.session import overriding
from skyframe.workspace import materialize

_SCORE_SCALE = 1_000_000
# Each language's candidates are ranked within this many shards before the final top-k.
_NUM_SHARDS = 64


def mine(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top ``per_language`` phrases per ``lang``, with a 1-based ``rank`` and the columns from ``score``.

    Candidates have two to ``max_words`` words and occur at least ``min_count`` times according to ``count_phrases``.
    They are ranked by score, with ties broken by count and then by UTF-8 byte order.

    A null language is treated as ``und``. Null and empty texts contribute no words, long texts are not truncated,
    and duplicate rows are all counted. Only ``lang`` and ``text`` are read. Languages without candidates produce no
    rows, and neither does empty input.
    """
    scored_df = score(*count_phrases(documents, max_words, min_count), nested_percent)
    sort_keys = desc("score"), desc("count"), "phrase"

    def select_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_keys)
        )
        return df.withColumn("rank", rank).filter(col("rank") <= per_language)

    # Below this threshold, Spark also applies the rank limit within each task before the shuffle.
    with overriding(
        documents.sparkSession,
        "spark.sql.optimizer.windowGroupLimitThreshold",
        str(per_language),
    ):
        shard_top_df = select_top_k(
            scored_df, "lang", pmod(xxhash64("phrase"), lit(_NUM_SHARDS))
        )
        return materialize(
            select_top_k(shard_top_df.drop("rank"), "lang").withColumn(
                "rank", col("rank").cast("long")
            )
        )


def score(counts: DataFrame, totals: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase using the two DataFrames returned by ``count_phrases``.

    Each split of a phrase scores ``count ** 2 / (left_count * right_count)``, computed in integer millionths without
    floating-point error. The phrase takes its lowest ``score``, with ties going to the earliest split. A phrase is
    dropped if a longer phrase containing it has at least ``nested_percent`` percent of its count. ``n`` is the total
    word count for its language.
    """
    splits_df = (
        counts.filter(col("phrase").contains(" "))
        .withColumn("cut", explode(sequence(lit(1), size(split("phrase", " ")) - 1)))
        .withColumn("left", expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", expr("substring(phrase, length(left) + 2)"))
    )
    # Prefixes and suffixes suffice: any nested phrase has a one-word extension at least as frequent as the outer phrase.
    subphrases_df = splits_df.select(
        "lang",
        explode(array("left", "right")).alias("phrase"),
        col("count").alias("longer"),
    )

    for side in ("left", "right"):
        side_counts_df = counts.withColumnsRenamed(
            {"phrase": side, "count": f"{side}_count"}
        )
        splits_df = look_up(
            splits_df, never_broadcast(side_counts_df), ["lang", side]
        ).drop(side)
    count, left, right = (
        f"cast({name} AS decimal(38))"
        for name in ("count", "left_count", "right_count")
    )
    splits_df = splits_df.withColumn(
        "score", expr(f"{count} * {count} * {_SCORE_SCALE} DIV ({left} * {right})")
    )

    split_sort_key = shiftleft("score", 32) + col("cut")
    return (
        splits_df.unionByName(
            subphrases_df.filter(col("phrase").contains(" ")), allowMissingColumns=True
        )
        .groupBy("lang", "phrase")
        .agg(
            *(F.max(name).alias(name) for name in ("count", "longer")),
            *(
                min_by(name, split_sort_key).alias(name)
                for name in ("left_count", "right_count", "score")
            ),
        )
        .filter(
            isnull("longer") | (100 * col("longer") < nested_percent * col("count"))
        )
        .drop("longer")
        .transform(look_up, totals, ["lang"])
    )
