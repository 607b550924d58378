"""Report queries that run each corpus operator on a directory of input tables. Long outputs are reported as hashes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
)

from skyframe.llm import (
    bpe,
    collocations,
    jaccard,
    licences,
    packing,
    personal_data,
    quality,
    substrings,
    tables,
    toxicity,
    urls,
)
from skyframe.llm.decontamination import find_leaks
from skyframe.llm.filter_audit import FilterAudit, Repeats
from skyframe.llm.token_counts import count_tokens

URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Return each document's count of words removed as duplicates and a hash of the space-joined remaining words."""
    deduped_df = substrings.remove_repeated_passages(
        tables.read(spark, data_dir, "documents"), window
    )
    normalised_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the token limit, and how many characters fit."""
    tokenizer_path = tables.tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts_df = count_tokens(
        tables.read(spark, data_dir, "documents"), tokenizer_path, limit
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer_path = tables.tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded_df = bpe.round_trip(
        tables.read(spark, data_dir, "documents"), tokenizer_path, packed=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span counts by seed kind, a hash of those spans, and the full span list."""
    pii_df = personal_data.find(tables.read(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_PATTERNS
        ),
        sha2(format_spans(filter_spans(*personal_data.SEED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate cluster id."""
    clusters_df = jaccard.link_similar(
        tables.read(spark, data_dir, "documents"), shingle_words, threshold
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Return the allow/block verdict, matching rule and language model scores for each page's URL."""
    classified_df = urls.classify_urls(tables.read(spark, data_dir, "pages"), rules)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, content ratio, and whether it passes the quality filter."""
    documents = tables.read(spark, data_dir, "documents")
    quality_df = quality.assess(
        documents, quality.fit(documents, tables.read(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's mentions of well-known licences. ``labels`` and ``score`` also include notices."""
    return licences.scan(tables.read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest match similarity and matching benchmark item ids."""
    leaks_df = find_leaks(
        tables.read(spark, data_dir, "documents"),
        tables.read(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, grade (0 clean, 1 mild, 2 severe) and expected severity."""
    documents = tables.read(spark, data_dir, "documents")
    graded_df = toxicity.grade(
        documents, toxicity.fit(documents, tables.read(spark, data_dir, "labels"))
    )
    return graded_df.select(
        "doc_id", "toxic", "grade", "expected_severity", "toxic_probability"
    )


def text_filters() -> dict[str, Column | Repeats]:
    """Return five common rejection conditions: too short, repetitive, excessive uppercase, markup, exact duplicate."""
    text = coalesce("text", lit(""))
    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    return {
        "A": size(words) < 50,
        "B": 100 * size(array_distinct(words)).cast("long")
        < 65 * size(words).cast("long"),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 5 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": Repeats(text),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention, removals, overlap and loss per source and step for every permutation of ``text_filters``."""
    audit = FilterAudit.of(
        tables.read(spark, data_dir, "documents"), text_filters(), "source"
    )
    labels = tables.read(spark, data_dir, "labels")
    report_df = audit.report(
        {"good": labels.filter("quality = 1"), "toxic": labels.filter("toxic = 1")}
    )
    return report_df.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    window: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each packed document segment's source range, training sequence position and token id checksum."""
    tokenizer_path = tables.tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    segments_df = packing.to_pieces(
        packing.pack(tables.read(spark, data_dir, "documents"), tokenizer_path, window)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 10, per_language: int = 2000
) -> DataFrame:
    """Return the top collocations per language, with phrase count ``a`` and weakest-split counts ``l`` and ``r``."""
    top_df = collocations.mine(
        tables.read(spark, data_dir, "documents"),
        min_count=min_count,
        per_language=per_language,
    )
    return top_df.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n",
        "score",
    )


def load_reference_sql(query: Callable) -> str:
    """Load a query's reference DuckDB SQL from the ``.sql`` file of the same name. Not every query has one."""
    return resources.files(__package__).joinpath(f"{query.__name__}.sql").read_text()
