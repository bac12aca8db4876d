"""Check sketch estimates against exact results, within their documented error bounds."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from random import Random

from flowsieve.operators.sketches import TRAFFIC_MEASURES, frequent_values
from flowsieve.plans.dashboards import (
    approx_distinct_log_ids,
    approx_traffic_percentiles,
)
from flowsieve.plans.messages import approx_hot_message_keys
from tests.builders import at, harmful, make_message, normal, write_tables


def test_hot_keys_are_detected_among_many_rare_keys(spark, tmp_path):
    counts = Counter({"0": 30_000, "": 150, "borderline": 101, "too rare": 49})
    counts.update(f"rare-{i}" for i in range(100_000 - counts.total()))
    keys = Random(3).sample([*counts.elements(), None], 100_001)
    messages = [
        make_message(offset, None, msg_key=key) for offset, key in enumerate(keys)
    ]
    hot_keys = approx_hot_message_keys(
        spark, write_tables(tmp_path, flow_messages=messages)
    ).collect()
    assert {row.msg_key for row in hot_keys} == {"0", "", "borderline"}
    for key, estimate, total in hot_keys:
        assert total == 100_000
        assert abs(estimate - counts[key]) <= 0.0005 * total


def test_frequent_values_tolerate_empty_partitions(spark, empty_dir):
    assert approx_hot_message_keys(spark, empty_dir).isEmpty()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    assert frequent_values(session.range(1), "id", share=0.5).collect() == [(0, 1, 1)]


def test_percentiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(4)
    normal_flows = [
        normal(dur=rng.gauss(0, 1), sbytes=rng.randrange(2**40)) for _ in range(20_000)
    ]
    harmful_flows = [
        harmful("1", dur=math.nan, rate=math.inf),
        harmful("2", dur=-2.0, rate=math.nan),
    ]
    result_df = approx_traffic_percentiles(
        spark,
        write_tables(tmp_path, normal_logs=normal_flows, harmful_logs=harmful_flows),
    )
    finite_values = {
        (flows[0]["threat_label"], measure): sorted(
            flow[measure] for flow in flows if math.isfinite(flow[measure])
        )
        for flows in (normal_flows, harmful_flows)
        for measure in TRAFFIC_MEASURES
    }
    for label, measure, flow_count, *estimates in result_df.collect():
        sorted_values = finite_values.pop((label, measure))
        assert flow_count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect.bisect_left(sorted_values, estimate) + 1
            max_rank = bisect.bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * flow_count + 1)
                <= quantile * flow_count
                <= max_rank + 0.001 * flow_count + 1
            )
    assert finite_values == {("DoS", "rate"): []}


def test_distinct_ids_are_estimated_per_day_and_trailing_week(spark, tmp_path):
    ids_by_day = {
        0: range(20_000),
        1: range(15_000, 25_000),
        6: ["", "", 0],
        7: [1],
        20: [None],
    }
    flows = [
        normal(
            log_id=log_id if log_id is None else str(log_id),
            ingestion_time=at(days=day),
        )
        for day, ids in ids_by_day.items()
        for log_id in ids
    ]
    result_df = approx_distinct_log_ids(
        spark, write_tables(tmp_path, normal_logs=flows)
    )
    for row, (day, ids) in zip(
        result_df.orderBy("traffic_day").collect(), ids_by_day.items(), strict=True
    ):
        week_ids = {
            log_id
            for window_day in range(day - 6, day + 1)
            for log_id in ids_by_day.get(window_day, [])
        }
        assert (row.traffic_day, row.events) == (at(days=day).date(), len(ids))
        assert math.isclose(row.day_ids, len(set(ids) - {None}), rel_tol=0.04)
        assert math.isclose(row.week_ids, len(week_ids - {None}), rel_tol=0.04)
