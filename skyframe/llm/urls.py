"""Rule-based URL filtering with two character language models as a fallback. Uses only built-in Spark functions.

One variable-order Markov model is trained on the URLs that the rules allow and another on those they block, both with
Witten-Bell smoothing. A URL's score is the mean log-likelihood ratio of its characters. A fifth of the rule-matched
URLs form a holdout set, which is also scored by models trained without it to calibrate the score as a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from skyframe.llm.rows import attach
from skyframe.operators.relational import look_up
from skyframe.workspace import materialize, scratch

ALLOW, BLOCK = "allow", "block"

_FOLDS = 5
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-3
_BROADCAST_GRAMS = 100_000
# Neither character can appear in a host or path, so they are safe start and end sentinels.
_START, _END = "?", "#"
# Training set filter for each model. The trial models exclude the calibration holdout set.
_MODELS = {
    "allowed": "NOT blocked",
    "blocked": "blocked",
    "trial_allowed": "NOT blocked AND NOT held_back",
    "trial_blocked": "blocked AND NOT held_back",
}


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    order: int = 4,
    block_threshold: float = 0.9,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    ``rules`` maps a host followed by a path prefix, such as ``example.org/ads/``, to ``ALLOW`` or ``BLOCK``. A rule
    matches its host and all subdomains. The longest match takes precedence, and ties go to ``BLOCK``. Unmatched URLs
    are blocked if the models, using up to ``order`` characters of context, give a probability of at least
    ``block_threshold``.

    Adds ``host`` (after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased), ``path`` (then up to
    ``?`` or ``#``), ``rule``, ``log_ratio``, ``block_probability`` and ``verdict``.

    A null URL, or one without ``://``, gets an empty host and path and null scores, and is allowed. If the holdout
    set lacks either class, or its blocked URLs do not score higher, the probability is null and only the rules
    apply. Long URLs are not truncated, and duplicate addresses count once. Empty input returns no rows.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    pages = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    pages = pages.withColumn("rule", _longest_matching_rule(rules))
    blocked_by_rule = when(
        isnotnull("rule"),
        col("rule").isin([rule for rule in rules if rules[rule] == BLOCK]),
    )
    address = concat("host", "path")

    with scratch(pages.sparkSession) as persist:
        addresses = pages.select(
            address.alias("address"), blocked_by_rule.alias("blocked")
        ).filter("address != ''")
        scores = materialize(_score_urls(persist(addresses.distinct()), order, persist))
    scores = scores.select(
        "id", "log_ratio", _calibrated_probability(scores).alias("block_probability")
    )
    scored = attach(pages, scores, id=xxhash64(address))
    is_blocked = coalesce(blocked_by_rule, col("block_probability") >= block_threshold)
    return scored.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        match_exprs.append(when(is_match, rule))
    return coalesce(*match_exprs, lit(None).cast("string"))


def _score_urls(
    addresses: DataFrame, order: int, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``id``, ``blocked``, ``held_back`` and the mean ``log_ratio`` and ``trial_ratio`` for each address."""
    padded = concat(lit(_START * order), "address", lit(_END))
    # Hash the address before the explode; in the same select it would be recomputed for every character.
    ngrams = addresses.withColumn("id", xxhash64("address")).select(
        "id",
        "blocked",
        (pmod("id", lit(_FOLDS)) == 0).alias("held_back"),
        explode(
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
        ).alias("gram"),
    )
    counts = [
        count_if(expr(predicate)).alias(f"n_{model}")
        for model, predicate in _MODELS.items()
    ]
    ratios = persist(
        _log_ratios(
            persist(ngrams.groupBy("gram").agg(count("*").alias("uses"), *counts)),
            order,
        )
    )

    # Broadcast the most frequent n-grams, which include all hot keys, to avoid skew. The rest use a regular join.
    frequent = persist(ratios.orderBy(desc("uses"), "gram").limit(_BROADCAST_GRAMS))
    rare = ngrams.join(broadcast(frequent.select("gram")), "gram", "left_anti").join(
        ratios, "gram"
    )
    scored = ngrams.join(broadcast(frequent), "gram").unionByName(rare)
    means = [F.round(avg(name), 9).alias(name) for name in ("log_ratio", "trial_ratio")]
    return scored.groupBy("id", "blocked", "held_back").agg(*means)


def _log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last character given its context.

    Witten-Bell smoothing: for a context seen ``total`` times with ``kinds`` distinct next characters, a character
    seen ``n`` times has probability ``(n + kinds * backoff) / (total + kinds)``, where ``backoff`` is its probability
    given the next shorter context. Unseen contexts fall back to ``backoff``, so the effective order depends on the data.
    """
    suffixes = array(*(right("gram", lit(length)) for length in range(1, order + 2)))
    suffixes = counts.withColumn("suffix", explode(suffixes))
    suffix_counts = suffixes.groupBy("suffix").agg(
        *(F.sum(f"n_{model}").alias(f"n_{model}") for model in _MODELS)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", expr("left(suffix, length(suffix) - 1)")
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(f"n_{model}").alias(f"total_{model}") for model in _MODELS),
        *(count_if(col(f"n_{model}") > 0).alias(f"kinds_{model}") for model in _MODELS),
    )
    suffix_stats = look_up(suffix_counts, context_counts, ["context"]).drop("context")
    levels = sort_array(
        collect_list(struct(F.length("suffix"), *suffix_stats.columns[1:]))
    ).alias("levels")
    by_ngram = look_up(
        suffixes.select("gram", "uses", "suffix"), suffix_stats, ["suffix"]
    ).groupBy("gram", "uses")

    def estimate_probability(model: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            n, total, n_distinct = (
                level[f"{name}_{model}"] for name in ("n", "total", "kinds")
            )
            return coalesce(
                try_divide(n + n_distinct * backoff, total + n_distinct), backoff
            )

        return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    return by_ngram.agg(levels).select(
        "gram",
        "uses",
        log(estimate_probability("blocked") / estimate_probability("allowed")).alias(
            "log_ratio"
        ),
        log(
            estimate_probability("trial_blocked")
            / estimate_probability("trial_allowed")
        ).alias("trial_ratio"),
    )


def _calibrated_probability(scores: DataFrame) -> Column:
    """Return ``P(blocked | log_ratio)``, modelling each class's scores as Gaussian with a pooled variance."""
    holdout = scores.filter("held_back AND blocked IS NOT NULL").groupBy("blocked")
    moments = sorted(
        holdout.agg(count("*"), avg("trial_ratio"), var_pop("trial_ratio")).collect()
    )
    if len(moments) < 2 or moments[1][2] <= moments[0][2]:
        return lit(None).cast("double")
    (_, n_allowed, mean_allowed, var_allowed), (
        _,
        n_blocked,
        mean_blocked,
        var_blocked,
    ) = moments
    variance = max(
        (n_allowed * var_allowed + n_blocked * var_blocked) / (n_allowed + n_blocked),
        _MIN_VARIANCE,
    )
    log_odds = (col("log_ratio") - (mean_allowed + mean_blocked) / 2) * (
        (mean_blocked - mean_allowed) / variance
    ) + math.log(n_blocked / n_allowed)
    return F.round(1 / (1 + exp(-log_odds)), 6)
