"""Tests that training parallelism scales with input size and stays within cluster memory."""

from __future__ import annotations

import itertools
import threading
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from flowsieve.model import forest
from flowsieve.model.forest import STANDARD_FOREST, ForestParams, fit, fit_forests
from flowsieve.plans import models, streams
from flowsieve.schemas import FLOW
from tests.builders import (
    SMALL_FOREST,
    at,
    capture,
    csv_line,
    create_dataframe,
    make_message,
    make_payload,
    make_training_flows,
    make_separable_flow,
    values,
    write_tables,
)


@pytest.fixture
def many_flows(spark, monkeypatch):
    """Return 120 flows and lower the row threshold so they count as a large training set."""
    monkeypatch.setattr(forest, "_FEW_ROWS", 100)
    return create_dataframe(spark, make_training_flows(), FLOW)


@pytest.fixture
def growing_together(model, monkeypatch):
    """Record the number of concurrent fits for each forest, with capacity limited to one row per task."""

    def fake_slow_fit(*_):
        active_fits.append(None)
        time.sleep(2)
        concurrency_counts.append(len(active_fits))
        active_fits.pop()
        return model.forest

    active_fits, concurrency_counts = [], []
    monkeypatch.setattr(forest, "_MOST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(forest, "_grow", fake_slow_fit)
    return concurrency_counts


def test_task_count_scales_with_rows_unless_configured():
    row_counts = (1, 800_000, 1_000_000, 2_500_000, 15_000_000, 100_000_000)
    assert [STANDARD_FOREST.tasks_for(num_rows) for num_rows in row_counts] == [
        4,
        4,
        8,
        12,
        12,
        72,
    ]
    assert {
        ForestParams(partitions=5).tasks_for(num_rows) for num_rows in row_counts
    } == {5}


def test_large_training_set_uses_more_partitions_and_groups_similar_rows(many_flows):
    rows = (
        forest._sample_and_partition(many_flows, 120, STANDARD_FOREST)
        .select(spark_partition_id(), "attack_cat")
        .collect()
    )
    assert len(rows) == 120
    assert {partition_id for partition_id, _ in rows} == set(range(8))
    assert len(list(itertools.groupby(rows))) == len(set(rows))


def test_fit_on_large_training_set_is_independent_of_partitioning(many_flows):
    fitted = [
        fit(many_flows.repartition(num_partitions), SMALL_FOREST)
        for num_partitions in (2, 5)
    ]
    assert (
        len(
            {
                model.forest.toDebugString.replace(model.forest.uid, "")
                for model in fitted
            }
        )
        == 1
    )
    assert fitted[0].evaluate(many_flows) == (1.0, 1.0)


def test_stream_uses_old_model_during_retraining(spark, model, tmp_path, monkeypatch):
    def fit_with_barrier(_):
        if next(fit_counter) == 2:
            barrier.wait()
        return model

    def start_with_barrier(*args):
        if next(start_counter) == 1:
            barrier.wait()
        return original_start(*args)

    fit_counter = itertools.count(1)
    start_counter = itertools.count(1)
    original_start = streams.start_classifier
    barrier = threading.Barrier(2, timeout=120)
    monkeypatch.setattr(streams, "fit", fit_with_barrier)
    monkeypatch.setattr(streams, "start_classifier", start_with_barrier)
    messages = [
        make_message(
            day, make_payload(make_separable_flow("Normal")), msg_time=at(days=day)
        )
        for day in range(2)
    ]
    predictions_df = streams.retrain_and_restart_stream(
        spark, write_tables(tmp_path, flow_messages=messages)
    )
    assert values(predictions_df, "msg_offset", "model_no") == [(0, 1), (1, 2)]


def test_model_swap_trains_sequentially_at_cluster_capacity(
    spark, tmp_path, growing_together
):
    data_dir = write_tables(
        tmp_path,
        labeled_flows=make_training_flows(),
        flow_csv_lines=capture("a.csv", map(csv_line, make_training_flows())),
        flow_messages=[make_message(0, make_payload(make_separable_flow("DoS")))],
    )
    assert values(
        models.model_swap_impact(spark, data_dir), "old_label", "new_label", "messages"
    ) == [("DoS", "DoS", 1)]
    assert growing_together == [1, 1]


def test_large_training_set_is_not_downsampled(spark):
    flows_df = create_dataframe(spark, make_training_flows(), FLOW)
    assert (
        sum(
            values(
                forest._sample_and_partition(flows_df, 15_000_000, STANDARD_FOREST),
                "weight",
            )
        )
        == 120
    )


def test_candidate_forests_train_sequentially_at_cluster_capacity(
    spark, growing_together
):
    fit_forests(
        create_dataframe(spark, make_training_flows(), FLOW),
        [ForestParams(num_trees, 1) for num_trees in (1, 2, 3)],
    )
    assert growing_together == [1, 1, 1]
