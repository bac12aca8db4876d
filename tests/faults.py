"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, method_name: str
) -> None:
    """Patch a method to raise ``ConnectionError`` on its next call only."""
    original_method = getattr(target, method_name)

    def restore_and_raise(*args: object, **kwargs: object) -> None:
        monkeypatch.setattr(target, method_name, original_method)
        raise ConnectionError("made-up outage")

    monkeypatch.setattr(target, method_name, restore_and_raise)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
