"""Tests that skew-aware operators return the same results as their naive equivalents."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from flowsieve.operators import joins
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.operators.quantiles import exact_percentiles
from flowsieve.operators.ranking import (
    block_id,
    latest_per_key,
    with_global_row_number,
    with_running_total,
)
from flowsieve.session import create_small_dataframe
from tests.builders import values


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE and auto-broadcast disabled, so small inputs shuffle like large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_global_row_numbers_are_consecutive_across_partitions(many_tasks):
    numbered_df = with_global_row_number(
        many_tasks.range(1000), "position", [col("id") % 3, desc("id")]
    )
    sorted_ids = sorted(range(1000), key=lambda x: (x % 3, -x))
    assert values(numbered_df, "position", "id") == list(enumerate(sorted_ids, start=1))


@pytest.mark.parametrize("given_slices", [False, True])
def test_running_totals_accumulate_across_blocks(many_tasks, given_slices):
    rng = Random(1)
    steps = rng.sample(range(-(2**18), 2**18), 500)
    rows = [(rng.choice("aaab"), step, rng.randrange(-5, 9)) for step in steps]
    df = create_small_dataframe(
        many_tasks, rows, {"key": "string", "step": "bigint", "value": "int"}
    )
    totals_df = with_running_total(
        df,
        "total",
        col("value"),
        ["step"],
        ["key"],
        block_id("step") if given_slices else None,
    )
    expected = [
        total
        for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0])
        for total in itertools.accumulate(value for *_, value in group)
    ]
    assert [
        total for *_, total in values(totals_df, "key", "step", "total")
    ] == expected


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_percentiles_are_exact(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, percents = Random(2), [1, 50, 95, 100]
    groups = {
        "narrow": [1000 + rng.random() / 1000 for _ in range(500)],
        "tied": [0.0] * 300 + [1.0] * 20,
        "wide": [-math.inf, -1e308, -5e-324, 0.0, 5e-324, 1e308, math.inf],
        "signed": [rng.gauss(0, 100) for _ in range(20)],
        None: [3.0],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("only null", None)]
    df = create_small_dataframe(spark, rows, {"name": "string", "number": "double"})
    assert dict(exact_percentiles(df, ["name"], "number", percents).collect()) == {
        key: [
            sorted(group)[math.ceil(percent * len(group) / 100) - 1]
            for percent in percents
        ]
        for key, group in groups.items()
    }


def test_skewed_join_distributes_hot_key_across_partitions(many_tasks):
    num_rows = 4 * joins.MIN_HOT_KEY_ROWS
    events_df = many_tasks.range(num_rows).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS event"
    )
    lookup_df = many_tasks.range(num_rows).selectExpr("id AS key", "-id AS detail")
    joined_df = joins.join_skewed(events_df, lookup_df, "key", spread_by=col("event"))
    assert joined_df.exceptAll(events_df.join(lookup_df, "key")).isEmpty()
    partition_sizes = values(
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < num_rows / 4


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_semi_and_anti_joins_split_matched_and_unmatched_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = create_small_dataframe(
        spark, [["b"], ["b"], ["c"], ["d"], [None]], {"key": "string"}
    )
    history_df = create_small_dataframe(
        spark, [["a"], ["b"], ["b"], ["d"], [None]], {"key": "string"}
    )
    assert values(joins.semi_join(df, history_df, ["key"]), "key") == ["b", "b", "d"]
    assert values(joins.anti_join(df, history_df, ["key"]), "key") == [None, "c"]


def test_broadcast_limit_accounts_for_string_length(spark):
    assert joins.fits_broadcast(spark.range(40).selectExpr("string(id) AS text"))
    assert not joins.fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000) AS text")
    )
    assert not joins.fits_broadcast(
        spark.range(40).selectExpr("array(struct(repeat('x', 1000000))) AS nested")
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_left_lookup_join_keeps_unmatched_rows(
    many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    events_df = many_tasks.range(3 * joins.MIN_HOT_KEY_ROWS).selectExpr(
        "nullif(id % 3, 2) AS key", "id"
    )
    joined_df = joins.join_lookup(
        events_df,
        many_tasks.sql("SELECT 0L AS key, 'found' AS detail"),
        "key",
        col("id"),
        "left",
    )
    counts = values(
        joined_df.groupBy("key", "detail").count(), "key", "detail", "count"
    )
    assert counts == [
        (*pair, joins.MIN_HOT_KEY_ROWS)
        for pair in [(None, None), (0, "found"), (1, None)]
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    schema = {"key": "string", "version": "int", "value": "string"}
    df = create_small_dataframe(
        spark, [["a", 1, "old"], ["a", 2, None], ["b", -1, "only"]], schema
    )
    assert values(latest_per_key(df, ["key"], "version"), "key", "value") == [
        ("a", None),
        ("b", "only"),
    ]


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(0, 1000, numPartitions=cores + 1)
    assert repartition_to_cores(many_partitions_df, ["id"]) is many_partitions_df
    repartitioned_df = repartition_to_cores(
        spark.range(0, 100 * cores, numPartitions=1), ["id"]
    )
    assert (
        len(Counter(repartitioned_df.select(spark_partition_id()).collect())) == cores
    )
