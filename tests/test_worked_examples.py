"""Test read-only queries against hand-calculated results on small datasets."""

from __future__ import annotations

import math

import pytest

from flowsieve.operators.evaluation import threshold_curve
from flowsieve.plans import alerts, dashboards, features
from flowsieve.session import create_small_dataframe
from tests.builders import (
    at,
    make_attempt,
    flow,
    harmful,
    make_message,
    make_payload,
    write_tables,
)


def test_feature_drift_computes_population_stability_index(spark, tmp_path):
    baseline = [flow(smean=size) for size in [10] * 6 + [20] * 4]
    live = [
        make_message(offset, make_payload(smean=size))
        for offset, size in enumerate([10, 15, 20, 25])
    ]
    data_dir = write_tables(
        tmp_path,
        labeled_flows=[*baseline, flow(dur=None)],
        flow_messages=[*live, make_message(9, "")],
    )
    # The cut points 10 and 20 give bins of 6, 4 and 0 baseline flows, and of 1, 2 and 1 live flows.
    bin_proportions = [
        (6.5 / 11.5, 1.5 / 5.5),
        (4.5 / 11.5, 2.5 / 5.5),
        (0.5 / 11.5, 1.5 / 5.5),
    ]
    psi = sum(
        (actual - expected) * math.log(actual / expected)
        for expected, actual in bin_proportions
    )
    drift_df = features.feature_drift(spark, data_dir).filter("feature_name = 'smean'")
    assert drift_df.collect() == [("smean", 10, 4, 3, pytest.approx(psi))]


def test_threat_spikes_exceed_four_times_trailing_24h_mean(spark, tmp_path):
    counts = {
        ("DoS", 0): 17,
        ("DoS", 24): 3,
        ("Worms", 1): 18,
        ("Worms", 25): 3,
        ("Worms", 50): 3,
        ("Generic", 30): 2,
    }
    documents = [
        harmful(
            f"{label} {hour} {i}",
            threat_label=label,
            ingestion_time=at(hours=hour, minutes=i),
        )
        for (label, hour), count in counts.items()
        for i in range(count)
    ]
    assert sorted(
        dashboards.threat_spikes(
            spark, write_tables(tmp_path, harmful_logs=documents)
        ).collect()
    ) == [
        ("DoS", at(hours=24), 3, 17, pytest.approx(72 / 17)),
        ("Worms", at(hours=50), 3, 0, None),
    ]


def test_delivery_history_deduplicates_and_orders_attempts(spark, tmp_path):
    outcomes = ["failed", "sent", "failed", "failed", "logged", "failed"]
    attempts = [
        make_attempt(i, "a", outcome, at(minutes=i // 2))
        for i, outcome in enumerate(outcomes)
    ]
    data_dir = write_tables(
        tmp_path,
        alert_attempts=[*reversed(attempts), attempts[2], make_attempt(9, "b", "Sent")],
    )
    assert sorted(alerts.alert_delivery_history(spark, data_dir).collect()) == [
        ("a", 2, 4, 2, at(), "failed", True),
        ("b", 0, 1, 1, None, "Sent", False),
    ]


def test_alert_latency_uses_first_delivery_at_or_after_ingestion(spark, tmp_path):
    documents = [
        *map(harmful, "abcd"),
        harmful("low", severity="LOW"),
        harmful("next", ingestion_time=at(days=1)),
    ]
    delivery_delays = [
        ("a", -5),
        ("a", 0),
        ("b", 2.5),
        ("b", 7),
        ("c", 90_000),
        ("low", 1),
    ]
    attempts = [
        make_attempt(i, log_id, "sent", at(seconds=delay))
        for i, (log_id, delay) in enumerate(delivery_delays)
    ]
    data_dir = write_tables(
        tmp_path,
        harmful_logs=documents,
        alert_attempts=[*attempts, make_attempt(9, "d", "failed")],
    )
    assert sorted(alerts.alert_latency_daily(spark, data_dir).collect()) == [
        (at().date(), "DoS", 4, 3, 2.5, 90_000, 90_000),
        (at(days=1).date(), "DoS", 1, 0, None, None, None),
    ]


def test_threshold_curve_uses_inclusive_thresholds(spark):
    scores = [
        (0.29, 1),
        (math.nextafter(0.29, 0), 1),
        (1.0, 1),
        (0.0, 0),
        (0.57, 0),
        (0.9, None),
        (0.9, 2),
    ]
    scores_df = create_small_dataframe(
        spark, scores, {"harm_score": "double", "label": "int"}
    )
    curve = sorted(threshold_curve(scores_df).collect())
    assert [row.caught for row in curve] == [3] * 29 + [2] + [1] * 71
    assert [row.false_alarm_rate for row in curve] == [1] + [0.5] * 57 + [0] * 43
    assert sorted(threshold_curve(scores_df.limit(0)).collect()) == [
        (pct, 0, 0, 0, 0, None, None) for pct in range(101)
    ]
