"""Column expressions that locate and replace text spans in time roughly linear in the text length."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

# One regex scan of a text costs about as much as this many plain substring searches.
_MAX_SEPARATE_SEARCHES = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass.

    Appending to an accumulator instead would copy it once per element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), length(F.bin(size(items))) - 1)
        return aggregate(
            transform(passes, lambda k: F.pow(2, k).cast("int")), items, scan_step
        )

    return let(values, scan)


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether a text contains any of the given short substrings. Long lists use a single regex scan."""
    if len(substrings) <= _MAX_SEPARATE_SEARCHES or "" in substrings:
        return exists(lit(list(substrings)), lambda s: text.contains(s))
    first_chars = "".join(sorted({re.escape(s[0]) for s in substrings}))
    return text.rlike(f"(?=[{first_chars}]){_build_trie_regex(substrings)}")


def _build_trie_regex(substrings: Sequence[str]) -> str:
    """Build a regex that matches wherever any of the substrings starts, testing each common prefix only once."""
    if len(substrings) == 1 or "" in substrings:
        return re.escape(min(substrings))
    groups = itertools.groupby(sorted(substrings), key=lambda s: s[0])
    branches = [
        re.escape(first_char) + _build_trie_regex([s[1:] for s in group])
        for first_char, group in groups
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start`` and ``end`` offsets in code points, its ``value``, and the text ``before`` and ``after``
    it, up to the adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)


def replaced(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span of ``text`` with ``replacement_fn(span)``. ``spans`` must be non-empty and sorted by ``start``.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced_chars = transform(sequence(start, end - 1), lambda pos: chars[pos])
            return when(start < end, array_join(sliced_chars, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement_fn(span)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends_expr = prefix_scan(spans["end"], greatest)
    return let(
        split(text, ""),
        lambda chars: let(
            max_ends_expr, lambda max_ends: rebuild_text(chars, max_ends)
        ),
    )
