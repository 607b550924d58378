"""Audit filter interactions: removals, redundancy and label loss at each step of every filter order.

The texts are scanned once to build a table of failing ids per filter. All metrics are then computed by joining ids:

- the rows that pass a set of filters are found by an anti join with each filter's table;
- the rows that fail a filter are found by a semi join with its table. They count as removed if they pass all
  preceding filters, and as redundant if a semi join matches them in a preceding filter's table;
- label loss uses the same joins, after a semi join with the labelled ids.

The remaining rows depend only on which filters have run, not on their order. The joins therefore run once per prefix
(the set of preceding filters, encoded as a bitmask), and only the counts are expanded to all permutations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
)

from skyframe.operators.relational import (
    computed_once,
    look_up,
    never_broadcast,
    union_all,
)
from skyframe.session import run_concurrently
from skyframe.workspace import materialize, scratch

# Seven filters already have 5,040 permutations, and the report has one row per step of each.
_MAX_FILTERS = 7
_SURVIVED, _WENT_EARLIER = range(2)


@dataclass(frozen=True)
class Repeats:
    """A deduplication filter. A row fails if any row with a smaller ``doc_id`` has the same SHA-256 of ``value``."""

    value: Column


@dataclass(frozen=True)
class FilterAudit:
    """Materialized pass/fail results for a set of filters.

    ``population`` holds each row's unique ``id``, ``doc_id`` and ``part``. ``failing`` maps each filter name to a
    DataFrame of the ids that fail it.
    """

    population: DataFrame
    failing: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        filters: Mapping[str, Column | Repeats],
        part: Column | str,
    ) -> FilterAudit:
        """Evaluate every filter on every row. A filter is either a failure condition or a ``Repeats``.

        A row passes if the condition or the ``Repeats`` value is null. A null ``part`` becomes the empty
        string. Only the filters read the texts, so text length does not matter. Identical rows are counted
        separately and are not flagged as duplicates of each other, as neither has the smaller id. A null id is
        neither smaller nor larger than any other, and has no label. No column of ``documents`` is modified or
        returned, so column names cannot collide. Empty input produces no rows.
        """
        if not 1 <= len(filters) <= _MAX_FILTERS:
            raise ValueError(f"an audit takes from 1 to {_MAX_FILTERS} filters")
        filter_cols = (
            (
                unhex(sha2(rule.value.cast("string"), 256))
                if isinstance(rule, Repeats)
                else rule
            ).alias(f"found{i}")
            for i, rule in enumerate(filters.values())
        )
        part = coalesce(
            (col(part) if isinstance(part, str) else part).cast("string"), lit("")
        ).alias("part")
        evaluated = documents.select("doc_id", part, *filter_cols).withColumn(
            "id", monotonically_increasing_id()
        )
        with scratch(documents.sparkSession) as materialize_temp:
            evaluated = materialize_temp(evaluated)
            failing_dfs = [
                _get_failing_ids(evaluated, f"found{i}", rule)
                for i, rule in enumerate(filters.values())
            ]
            jobs = (
                lambda df=df: materialize(df)
                for df in [evaluated.select("id", "doc_id", "part"), *failing_dfs]
            )
            population, *failing_dfs = run_concurrently(documents.sparkSession, *jobs)
        return cls(population, dict(zip(filters, failing_dfs)))

    def survivors(self, names: Iterable[str]) -> DataFrame:
        """Return the ``doc_id`` and ``part`` of the rows that pass the named filters."""
        return self._surviving(
            self.population.withColumn("prefix", lit(self._mask(names)))
        ).select("doc_id", "part")

    def removals(self, name: str, after: Iterable[str] = ()) -> DataFrame:
        """Return the ``doc_id`` and ``part`` of the rows a filter removes once the filters in ``after`` have run."""
        failing_rows = self.population.join(self.failing[name], "id", "left_semi")
        return self._surviving(
            failing_rows.withColumn("prefix", lit(self._mask(after)))
        ).select("doc_id", "part")

    def report(self, labelled: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` (an array of names) and 1-based ``step``, with its ``filter``.

        Row counts are per part: ``kept`` remain after the step, ``removed`` are dropped by it, ``redundant`` fail its
        filter but were already dropped, and ``unique_fails`` fail only that filter. ``labelled`` maps each label to
        a DataFrame of its ``doc_id`` values (duplicates are ignored), and ``{label}_lost`` counts the removed rows
        with that label. ``shapley`` is the filter's removal count summed over all orders.
        """
        labelled, full_mask = labelled or {}, self._mask(self.failing)
        per_part = self._counts(list(labelled.values())).groupBy("part")
        entries = collect_list(
            struct(_key("measure", "prefix", "bit", "cohort"), "count")
        )
        names = lit(list(self.failing))
        orders = [
            "".join(map(str, order))
            for order in itertools.permutations(range(len(self.failing)))
        ]
        steps = (
            per_part.agg(map_from_entries(entries).alias("counts"))
            .withColumn("order", explode(split(lit(" ".join(orders)), " ")))
            .transform(computed_once, numbers=split("order", "").cast("array<int>"))
            .select("*", posexplode("numbers").alias("place", "number"))
            .transform(
                computed_once,
                prefix=expr(
                    "aggregate(slice(numbers, 1, place), 0, (m, n) -> m + (1 << n))"
                ),
            )
        )
        prefix = col("prefix")
        bit = expr("1 << number")

        def get_count(
            measure: int, after: Column, filter_bit: Column | int, cohort: int = 0
        ) -> Column:
            count = try_element_at(
                "counts", _key(lit(measure), after, lit(filter_bit), lit(cohort))
            )
            return coalesce(count, lit(0))

        return steps.select(
            "part",
            transform("numbers", lambda i: names[i]).alias("filter_order"),
            (col("place") + 1).alias("step"),
            names[col("number")].alias("filter"),
            get_count(_SURVIVED, prefix + bit, 0).alias("kept"),
            get_count(_SURVIVED, prefix, bit).alias("removed"),
            get_count(_WENT_EARLIER, prefix, bit).alias("redundant"),
            get_count(_SURVIVED, full_mask - bit, bit).alias("unique_fails"),
            *(
                get_count(_SURVIVED, prefix, bit, i).alias(f"{label}_lost")
                for i, label in enumerate(labelled, 1)
            ),
        ).withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
        )

    def _counts(self, labelled: list[DataFrame]) -> DataFrame:
        """Count the rows per ``part`` that pass or fail each ``prefix``, as indicated by ``measure``.

        Counts cover all rows when ``bit`` is 0, and otherwise only the rows failing that filter. A non-zero
        ``cohort`` further restricts them to the label with that 1-based index.
        """
        population = self.population
        prefixes = sequence(lit(0), lit(self._mask(self.failing)))
        failing_rows = materialize(
            union_all(
                population.join(never_broadcast(ids), "id", "left_semi").withColumn(
                    "bit", lit(bit)
                )
                for bit, ids in self._by_bit().items()
            )
        )
        all_rows = population.withColumn("bit", lit(0)).unionByName(failing_rows)
        cohorts = [all_rows, *(_filter_labelled(failing_rows, ids) for ids in labelled)]
        cohort_rows = union_all(
            df.withColumn("cohort", lit(i)) for i, df in enumerate(cohorts)
        )

        def explode_prefixes(df: DataFrame) -> DataFrame:
            # Repartition by id before exploding the prefixes, so the joins do not shuffle the exploded rows.
            partitioned = df.drop("doc_id").repartition("id").sortWithinPartitions("id")
            return partitioned.withColumn("prefix", explode(prefixes)).filter(
                "prefix & bit = 0"
            )

        failures = never_broadcast(
            union_all(_as_failures(ids, bit) for bit, ids in self._by_bit().items())
        )
        redundant = explode_prefixes(failing_rows.withColumn("cohort", lit(0))).join(
            failures, _failure_condition(), "left_semi"
        )
        rows_by_measure = {
            _SURVIVED: self._surviving(explode_prefixes(cohort_rows)),
            _WENT_EARLIER: redundant,
        }
        return union_all(
            df.groupBy("part", "prefix", "bit", "cohort")
            .count()
            .withColumn("measure", lit(measure))
            for measure, df in rows_by_measure.items()
        )

    def _surviving(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` passes every filter in their ``prefix``."""
        for bit, ids in self._by_bit().items():
            df = df.join(
                never_broadcast(_as_failures(ids, bit)),
                _failure_condition(),
                "left_anti",
            )
        return df

    def _by_bit(self) -> dict[int, DataFrame]:
        return {1 << i: ids for i, ids in enumerate(self.failing.values())}

    def _mask(self, names: Iterable[str]) -> int:
        return sum({1 << list(self.failing).index(name) for name in names})


def _get_failing_ids(
    df: DataFrame, filter_col: str, rule: Column | Repeats
) -> DataFrame:
    if not isinstance(rule, Repeats):
        return df.filter(filter_col).select("id")
    df = df.select("id", "doc_id", filter_col).dropna()
    id_ranges = df.groupBy(filter_col).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return (
        look_up(df, never_broadcast(id_ranges.filter("first < last")), [filter_col])
        .filter("doc_id > first")
        .select("id")
    )


def _filter_labelled(df: DataFrame, labelled: DataFrame) -> DataFrame:
    return look_up(
        df,
        never_broadcast(labelled.select("doc_id").dropna().distinct()),
        ["doc_id"],
        "left_semi",
    )


def _as_failures(ids: DataFrame, bit: int) -> DataFrame:
    return ids.select(col("id").alias("failed_id"), lit(bit).alias("failed_bit"))


def _failure_condition() -> Column:
    return expr("id = failed_id AND prefix & failed_bit != 0")


def _key(*fields: Column | str) -> Column:
    return concat_ws(" ", *fields)
