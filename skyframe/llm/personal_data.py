"""PII detection and redaction by pattern bootstrapping, using only built-in Spark functions.

Seeds are validated emails, IP addresses, card numbers, phone numbers and values in secret assignments. Any other token
that is not a plain word is a candidate. Seeds and candidates form a bipartite graph with their lexical patterns: their
left and right context, and their shape (prefix and length). A pattern's score is the mean confidence of its matches,
and an instance's confidence is the probability that at least one of its trusted patterns is correct (noisy-OR). Each
iteration can promote new patterns to trusted, which detects identifiers that no regular expression covers.

Two rules limit false positives. Every match of a context pattern with a plain word in the corpus counts as negative
evidence, so common words never become trusted contexts. A candidate is also only flagged where its own context or
shape is trusted.

Mentions and contexts never span lines, so the expensive regexes only run on lines that could contain a match.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from skyframe.llm import spans
from skyframe.llm.rows import attach, text, temp_column_name
from skyframe.operators.relational import (
    computed_once,
    create_local_table,
    look_up,
    adaptive_lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from skyframe.workspace import materialize, scratch

# These patterns never backtrack into a character run or start inside one. This does not affect the matches, but
# avoids quadratic time and stack overflows on long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# The seed patterns for these kinds are slow to scan with, so prefilter on a fragment that every match contains.
_PREFILTER_PATTERNS = {"email": "@", "ip": r"\.[0-9]"}
DISCOVERED_KIND = "identifier"
KINDS = [*SEED_PATTERNS, DISCOVERED_KIND]

# A token is a plain word unless it contains a digit, "@" or "_". Uncased letters, such as Chinese, end a token.
# Digits are enumerated because Java matches a character list faster than a range mixed with other characters.
_UNUSUAL = "[0123456789@_]"
_IN_TOKEN = r"[\w.+/@\p{LC}-]"
_CANDIDATE = (
    rf"(?<!{_IN_TOKEN})[\p{{LC}}.+/-]*+{_UNUSUAL}{_IN_TOKEN}*(?<=[\p{{LC}}0-9])"
)
_PLAIN_WORD = (
    rf"(?<!{_IN_TOKEN})(?![\p{{LC}}.+/-]*+{_UNUSUAL}){_IN_TOKEN}+(?<=\p{{LC}})"
)
_MIN_SECRET_LENGTH = 6
_SECRET_CUE = r"""(?i)(password|passwd|secret|token|api[ _-]?key)["']? ?[=:] ?["']?\z"""
_GAP = r"[^\p{L}\p{N}\n]{1,5}"
# Prefix that marks shape patterns. It is unambiguous because context patterns never contain digits.
_SHAPE = "0"
_NUM_SHARDS = 32
_MOST_LISTED_CONTEXTS = 100_000
_MOST_NEEDLES = 100
_LONGEST_NEEDLE = 64


def find(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    passes: int | None = None,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end`` (exclusive, in code points) and ``kind`` of each PII match.

    Spans are sorted by start, then in ``KINDS`` order; spans of different seed kinds may overlap. IP octets must be
    at most 255, card numbers need 12 to 19 digits and a valid Luhn checksum, and phone numbers need 9 to 15 digits.
    ``known_values`` can supply extra seeds in a ``value`` column. These are single tokens, including plain words, and
    every occurrence is flagged. A pattern is trusted once it has ``min_support`` trusted instances and a score of at
    least ``min_confidence``. Bootstrapping runs until it finds no new instances, or for at most ``passes`` iterations.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows get the same spans, and
    duplicate values count once towards a pattern's support. ``doc_id`` may be null or duplicated. Empty input
    produces no rows.
    """
    annotated = _attach_spans(
        documents, "spans", known_values, passes, min_confidence, min_support
    )
    return annotated.withColumn("spans", coalesce("spans", array()))


def redact(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    passes: int | None = None,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Replace each span that ``find`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without spans (including nulls) and other columns are unchanged.
    """
    spans_col = temp_column_name()
    annotated = _attach_spans(
        documents, spans_col, known_values, passes, min_confidence, min_support
    )
    redacted = spans.replaced(
        text(),
        col(spans_col),
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    return annotated.withColumn(
        "text", when(isnull(spans_col), col("text")).otherwise(redacted)
    ).drop(spans_col)


def _attach_spans(
    documents: DataFrame,
    spans_col: str,
    known_values: DataFrame | None,
    passes: int | None,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    join_keys = {"doc_id": col("doc_id"), "content": xxhash64("text")}
    char_pattern = _UNUSUAL if known_values is None else "."
    may_contain_pii = col("text").cast("string").rlike(char_pattern).eqNullSafe(True)
    texts = (
        documents.filter(may_contain_pii)
        .select("doc_id", "text")
        .withColumns({**join_keys, "text": text()})
    )
    is_secret = (F.length("value") >= _MIN_SECRET_LENGTH) & col("before").rlike(
        _SECRET_CUE
    )
    is_seed = (col("kind") != DISCOVERED_KIND) | is_secret
    mentions = (
        _extract_passages(texts, char_pattern)
        .select(
            *join_keys,
            "offset",
            inline(
                _extract_mentions(col("passage"), plain_words=known_values is not None)
            ),
        )
        .withColumns({bound: col("offset") + col(bound) for bound in ("start", "end")})
        .drop("offset")
    )
    with scratch(documents.sparkSession) as checkpoint:
        if known_values is not None:
            known_seeds = checkpoint(
                known_values.select("value", lit(True).alias("listed")).distinct()
            )
            mentions, is_seed = adaptive_lookup_join(
                mentions, known_seeds, ["value"], "left"
            ), is_seed | isnotnull("listed")
        mentions = mentions.withColumns(
            {"is_seed": is_seed, "patterns": _patterns()}
        ).drop("before", "after")
        mentions = checkpoint(
            mentions.filter(col("value").rlike(_UNUSUAL) | col("is_seed"))
        )
        graph = _PatternGraph(
            mentions, documents.select("text"), checkpoint, min_confidence, min_support
        )
        candidates = mentions.filter("NOT is_seed").withColumn(
            "pattern", explode("patterns")
        )
        detected = mentions.filter("is_seed").union(
            null_safe_semi_join(candidates, graph.spread(passes), ["pattern"]).drop(
                "pattern"
            )
        )
        rank = array_position(lit(KINDS), col("kind")).alias("rank")
        sorted_spans = sort_array(collect_set(struct("start", rank, "end", "kind")))
        detected = materialize(
            detected.groupBy(*join_keys).agg(
                transform(sorted_spans, lambda s: s.dropFields("rank")).alias(spans_col)
            )
        )
    # Texts that cannot contain a span bypass the join to avoid being shuffled.
    skipped_docs = documents.filter(~may_contain_pii).withColumn(spans_col, lit(None))
    return attach(documents.filter(may_contain_pii), detected, **join_keys).union(
        skipped_docs
    )


class _PatternGraph:
    """Bipartite graph of distinct mention values and their patterns, with the corpus used to score the patterns."""

    def __init__(
        self,
        mentions: DataFrame,
        texts: DataFrame,
        checkpoint: Callable,
        min_confidence: float,
        min_support: int,
    ):
        self._texts, self._keep = texts, checkpoint
        self._is_trusted = (col("score") >= min_confidence) & (
            col("support") >= min_support
        )
        self._edges = checkpoint(
            mentions.select("value", explode("patterns").alias("pattern")).distinct()
        )
        self._seeds = (
            mentions.filter("is_seed")
            .select("value", lit(1.0).alias("confidence"))
            .distinct()
        )
        # Cached plain-word match counts for each (pattern, corpus split) pair scanned so far.
        self._searched = create_local_table(
            texts.sparkSession, [], "pattern string, share int, n_plain bigint"
        )

    def spread(self, passes: int | None) -> DataFrame:
        """Iteratively propagate confidence between instances and patterns, and return the trusted patterns."""
        trusted = self._keep(self._seeds)
        patterns = self._searched
        for _ in itertools.islice(itertools.count(), passes):
            patterns = self._trusted_patterns(trusted)
            noisy_or = F.round(1 - exp(F.sum(log1p(-col("score")))), 9).alias(
                "confidence"
            )
            matched = (
                look_up(self._edges, patterns, ["pattern"])
                .groupBy("value")
                .agg(noisy_or)
            )
            if (
                patterns.isEmpty()
                or null_safe_anti_join(matched, trusted, ["value"]).isEmpty()
            ):
                break
            trusted = self._keep(
                trusted.union(matched)
                .groupBy("value")
                .agg(F.max("confidence").alias("confidence"))
            )
        return patterns

    def _trusted_patterns(self, trusted: DataFrame) -> DataFrame:
        """Score patterns against the trusted instances and return those that meet the thresholds.

        Plain-word matches can only lower a score, so patterns that fail on a small sample are pruned before the
        rest of the corpus is scanned.
        """
        aggregates = (
            F.sum("confidence").alias("total"),
            count("confidence").alias("support"),
            count("*").alias("n"),
        )
        pattern_stats = (
            look_up(self._edges, trusted, ["value"], "left")
            .groupBy("pattern")
            .agg(*aggregates)
        )
        patterns = self._scored(pattern_stats)
        in_sample = pmod(xxhash64("text"), lit(_NUM_SHARDS)) == 0
        for split_id, texts in enumerate(
            map(self._texts.where, (in_sample, ~in_sample))
        ):
            contexts = patterns.select("pattern").filter(
                ~col("pattern").startswith(_SHAPE)
            )
            unscanned = null_safe_anti_join(
                contexts, self._searched.filter(col("share") == split_id), ["pattern"]
            )
            if substrings := _prefilter_substrings(unscanned):
                matches = _find_plain_word_matches(texts, unscanned, substrings)
                match_counts = (
                    matches.union(unscanned)
                    .groupBy("pattern")
                    .agg(lit(split_id), count("*") - 1)
                )
                self._searched = self._keep(self._searched.union(match_counts))
                patterns = self._scored(patterns)
        return patterns

    def _scored(self, patterns: DataFrame) -> DataFrame:
        """Return the patterns trusted given the current counts. Adding 1 to the denominator keeps scores below 1."""
        plain_counts = self._searched.groupBy("pattern").agg(
            F.sum("n_plain").alias("n_plain")
        )
        score = expr("round(total / (n + coalesce(n_plain, 0) + 1), 9)")
        scored = patterns.join(plain_counts, "pattern", "left").withColumn(
            "score", score
        )
        return self._keep(scored.filter(self._is_trusted).drop("n_plain"))


def _patterns() -> Column:
    """Build a mention's lexical patterns. Left contexts end with a separator, and right contexts start with one."""
    reversed_left = reverse(lower("before"))
    left_contexts = (
        reverse(regexp_extract(reversed_left, rf"\A(?:{_GAP}\p{{L}}++){{{n}}}", 0))
        for n in (1, 2)
    )
    right_context = regexp_extract(lower("after"), rf"\A{_GAP}\p{{L}}+", 0)
    prefix = nullif(
        regexp_extract("value", r"^(?:[A-Za-z]{2,8}[_-]|[A-Z]{3})", 0), lit("")
    )
    shape = concat(lit(_SHAPE), prefix, F.length("value").cast("string"))
    return array_remove(array_compact(array(*left_contexts, right_context, shape)), "")


def _prefilter_substrings(contexts: DataFrame) -> list[str]:
    """Return a bounded list of substrings such that any line matching a context contains at least one.

    The substrings get shorter as the number of contexts grows.
    """
    patterns = {
        row.pattern for row in contexts.limit(_MOST_LISTED_CONTEXTS + 1).collect()
    }
    if len(patterns) > _MOST_LISTED_CONTEXTS:
        return [""]
    substrings = [
        pattern
        for pattern in patterns
        if not any(pattern[start:] in patterns for start in range(1, len(pattern)))
    ]
    prefix_sets = (
        {substring[:length] for substring in substrings}
        for length in range(_LONGEST_NEEDLE, -1, -1)
    )
    return sorted(
        next(prefixes for prefixes in prefix_sets if len(prefixes) <= _MOST_NEEDLES)
    )


def _find_plain_word_matches(
    texts: DataFrame, contexts: DataFrame, substrings: list[str]
) -> DataFrame:
    """Return one row per plain-word match of each ``pattern`` in ``contexts``, prefiltering lines by ``substrings``."""
    lowercased = computed_once(texts, lowered=lower(text())).filter(
        spans.contains_any(col("lowered"), substrings)
    )
    lines = lowercased.select(explode(split("lowered", "\n")).alias("line"))
    lines = lines.filter(spans.contains_any(col("line"), substrings))
    plain_word = rf"\p{{L}}++(?![.+/-]?\p{{L}}*+{_UNUSUAL})"
    left_regexes = (
        rf"(?=((?:\p{{L}}++{_GAP}){{{n}}}){plain_word})\p{{L}}++|\p{{L}}++"
        for n in (1, 2)
    )
    right_regex = rf"(?<!{_IN_TOKEN})\p{{L}}++(?=({_GAP}\p{{L}}++))"
    matches = concat(
        *(
            regexp_extract_all("line", lit(regex), 1)
            for regex in (*left_regexes, right_regex)
        )
    )
    return adaptive_lookup_join(
        lines.select(explode_outer(matches).alias("pattern")), contexts, ["pattern"]
    )


def _extract_passages(texts: DataFrame, char_pattern: str) -> DataFrame:
    """Explode each text into runs of lines matching ``char_pattern``, as ``passage`` and ``offset`` columns."""
    other_cols = [name for name in texts.columns if name != "text"]
    passages = texts.select(
        *other_cols,
        inline(spans.matches(col("text"), rf"(?md)^(?:.*?{char_pattern}.*\n?)++")),
    )
    return passages.select(
        *other_cols, col("start").alias("offset"), col("value").alias("passage")
    )


def _extract_mentions(content: Column, plain_words: bool) -> Column:
    """Extract valid seed matches and the candidates that do not overlap them, each tagged with its ``kind``."""

    def extract_matches(kind: str, pattern: str) -> Column:
        prefiltered = (
            when(content.rlike(_PREFILTER_PATTERNS[kind]), content).otherwise("")
            if kind in _PREFILTER_PATTERNS
            else content
        )
        valid_matches = F.filter(
            spans.matches(prefiltered, pattern),
            lambda match: _is_valid(kind, match["value"]),
        )
        return transform(
            valid_matches, lambda match: match.withField("kind", lit(kind))
        )

    def drop_overlapping_candidates(mentions: Column) -> Column:
        def get_seed_field(field: str) -> Column:
            return transform(
                mentions,
                lambda mention: when(
                    mention["kind"] != DISCOVERED_KIND, mention[field]
                ),
            )

        max_seed_end = spans.prefix_scan(get_seed_field("end"), greatest)
        next_seed_start = reverse(
            spans.prefix_scan(reverse(get_seed_field("start")), least)
        )
        zipped = arrays_zip(
            mentions.alias("it"),
            max_seed_end.alias("reached"),
            next_seed_start.alias("upcoming"),
        )

        def should_keep(entry: Column) -> Column:
            overlaps_seed = (entry["it"]["start"] < entry["reached"]) | (
                entry["upcoming"] < entry["it"]["end"]
            )
            return (entry["it"]["kind"] != DISCOVERED_KIND) | ~overlaps_seed.eqNullSafe(
                True
            )

        return F.filter(zipped, should_keep)["it"]

    matches = [
        extract_matches(kind, pattern)
        for kind, pattern in (SEED_PATTERNS | {DISCOVERED_KIND: _CANDIDATE}).items()
    ]
    if plain_words:
        matches.append(extract_matches(DISCOVERED_KIND, _PLAIN_WORD))
    return spans.let(sort_array(concat(*matches)), drop_overlapping_candidates)


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    match kind:
        case "ip":
            return value.rlike(
                r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
            )
        case "card":
            return F.length(digits).between(12, 19) & _passes_luhn(digits)
        case "phone":
            return F.length(digits).between(9, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is a multiple of 10."""
    weighted_digits = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            weighted_digits,
            lit(0),
            lambda acc, n: acc + when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )
