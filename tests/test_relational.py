"""Tests for the generic relational operators on skewed inputs."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from skyframe.operators import relational
from skyframe.operators.holes import connected_components
from skyframe.session import overriding
from tests.support import assert_same_rows


@pytest.mark.parametrize("only_even", [False, True])
def test_preceding_count_accumulates_across_buckets_of_skewed_group(table, only_even):
    rows = [
        {"group": "hot" if n % 10 else f"cold {n % 30}", "n": n}
        for n in random.Random(1).sample(range(9**6), 60_000)
    ]
    condition = col("n") % 2 == 0 if only_even else None
    expected, running_counts = [], {}
    for row in sorted(rows, key=lambda row: row["n"]):
        expected.append((*row.values(), running_counts.setdefault(row["group"], 0)))
        running_counts[row["group"]] += not only_even or row["n"] % 2 == 0
    assert_same_rows(
        relational.with_preceding_count(
            table("group string, n int", *rows), ["group"], ["n"], "before", condition
        ),
        expected,
    )


def test_skew_join_is_applied_between_two_aggregations(spark, capsys):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 1, id) AS key", "id"
    )
    lookup_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    with (
        overriding(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        overriding(spark, "spark.sql.shuffle.partitions", "16"),
        overriding(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        overriding(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB"
        ),
        overriding(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB"),
    ):
        totals_df = (
            relational.look_up(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.sum("count"))
        )
        totals_df.collect()
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_large_range_is_fully_expanded_across_partitions(table):
    ranges_df = table(
        "low bigint, high bigint",
        {"low": -3, "high": 50_000},
        {"low": 2, "high": 1},
        {"low": 1},
    )
    expanded_df = relational.expand_range(
        ranges_df, col("low"), col("high"), "n"
    ).withColumn("task", spark_partition_id())
    stats = expanded_df.agg(
        count("n"), count_distinct("n"), F.min("n"), F.max("n"), count_distinct("task")
    ).first()
    assert tuple(stats) == (50_004, 50_004, -3, 50_000, 4)


def test_finds_gaps_within_and_across_bitmasks(table):
    ticks = sorted(
        {
            -200,
            -65,
            -64,
            -1,
            0,
            62,
            63,
            64,
            127,
            129,
            10**12,
            *random.Random(2).sample(range(300, 900), 400),
        }
    )
    ticks_df = table(
        "series int, tick bigint",
        *({"series": 1, "tick": tick} for tick in ticks * 2),
        {"series": 2, "tick": 5},
    )
    expected = [
        (1, prev_tick, next_tick)
        for prev_tick, next_tick in zip(ticks, ticks[1:])
        if next_tick - prev_tick > 1
    ]
    assert_same_rows(relational.find_gaps(ticks_df, ["series"], col("tick")), expected)


def test_connected_components_on_random_chain_and_star_graphs(table):
    chain = random.Random(3).sample(range(100), 100)
    edges = (
        [(1, *pair) for pair in zip(chain, chain[1:])]
        + [(2, 500, leaf) for leaf in range(7, 50)]
        + [(2, 1, 2)]
    )
    edges_df = table(
        "graph int, node bigint, root bigint",
        *(
            {"graph": g, "node": max(endpoints), "root": min(endpoints)}
            for g, *endpoints in edges
        ),
    )
    expected = (
        [(1, node, 0) for node in range(1, 100)]
        + [(2, node, 7) for node in [*range(8, 50), 500]]
        + [(2, 2, 1)]
    )
    assert_same_rows(connected_components(edges_df, ["graph"]), expected)


def test_union_all_aligns_different_schemas_by_column_name(table):
    union_df = relational.union_all(
        [
            table("a int, b int", {"a": 1, "b": 2}),
            table("c int, a int", {"c": 3, "a": 4}),
        ]
    )
    assert_same_rows(union_df, [(1, 2, None), (4, None, 3)])


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 channels"):
        relational.collect_bounded(spark.range(4), 3, "channels")
