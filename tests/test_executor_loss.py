"""Tests that results which depend on sampling or row order are stable after executor loss."""

from __future__ import annotations

from pyspark.sql.functions import expr

from flowsieve.model import forest
from flowsieve.operators.ranking import with_global_row_number
from flowsieve.sources.inputs import read_table
from tests.builders import SMALL_FOREST, values
from tests.faults import simulate_executor_loss


def test_global_row_numbers_are_stable_after_executor_loss(spark):
    shuffled_df = spark.range(5000).withColumn("noise", expr("uuid()")).repartition(7)
    numbered_df = with_global_row_number(shuffled_df, "position", ["noise"])
    before = values(numbered_df, "position", "id")
    simulate_executor_loss(spark)
    assert values(numbered_df, "position", "id") == before
    assert [position for position, _ in before] == list(range(1, 5001))


def test_training_is_deterministic_after_executor_loss(spark, small_dir, monkeypatch):
    def fit_and_dump_trees():
        fitted = forest.fit(
            read_table(spark, small_dir, "labeled_flows"), SMALL_FOREST
        ).forest
        return fitted.toDebugString.replace(fitted.uid, "")

    def train_after_executor_loss(train_df, *args):
        train_df.count()
        simulate_executor_loss(spark)
        return original_grow(train_df, *args)

    expected_trees = fit_and_dump_trees()
    original_grow = forest._grow
    monkeypatch.setattr(forest, "_grow", train_after_executor_loss)
    assert fit_and_dump_trees() == expected_trees
