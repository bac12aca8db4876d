"""Tests for harmful flow clustering and novelty scoring of live flows."""

from __future__ import annotations

import math
from random import Random

import numpy as np

from flowsieve.model.clusters import SHAPE_FEATURES, cluster_by_shape
from flowsieve.plans.models import harmful_flow_clusters, novel_flow_scores
from flowsieve.schemas import STORED_FLOW
from flowsieve.sources.inputs import read_table
from tests.builders import (
    create_dataframe,
    harmful,
    make_message,
    make_payload,
    make_separable_flow,
    values,
    write_tables,
)


def test_clusters_converge_with_low_inertia(spark, medium_dir):
    flows_df = read_table(spark, medium_dir, "harmful_logs").select(
        "log_id", *SHAPE_FEATURES
    )
    clustered_pdf = (
        harmful_flow_clusters(spark, medium_dir)
        .join(flows_df, "log_id")
        .toArrow()
        .to_pandas()
    )
    points = np.log1p(
        np.nan_to_num(
            clustered_pdf[list(SHAPE_FEATURES)].to_numpy(float), posinf=0
        ).clip(min=0)
    )
    centroids = np.unique(np.stack(clustered_pdf.centre), axis=0)
    min_sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)

    def compute_inertia(cluster_points):
        return ((cluster_points - cluster_points.mean(axis=0)) ** 2).sum()

    assert (len(clustered_pdf), len(centroids)) == (flows_df.count(), 8)
    assert np.allclose(clustered_pdf.squared_distance, min_sq_distances)
    assert np.allclose(
        ((points - np.stack(clustered_pdf.centre)) ** 2).sum(axis=1), min_sq_distances
    )
    assert (
        sum(
            compute_inertia(points[clustered_pdf.cluster_id == cluster_id])
            for cluster_id in range(8)
        )
        >= 0.99 * min_sq_distances.sum()
    )
    assert min_sq_distances.sum() <= compute_inertia(points) / 4


def test_distinct_points_become_centroids_when_fewer_than_k(spark):
    durations = [0.0, -1.0, math.nan, math.inf, 50.0, 50.0]
    flows_df = create_dataframe(
        spark,
        [harmful(str(i), dur=dur) for i, dur in enumerate(durations)],
        STORED_FLOW,
    )
    _, cluster_ids, distances = zip(
        *values(cluster_by_shape(flows_df), "log_id", "cluster_id", "squared_distance")
    )
    assert cluster_ids in [(0, 0, 0, 0, 1, 1), (1, 1, 1, 1, 0, 0)]
    assert max(distances) < 1e-12
    assert values(cluster_by_shape(flows_df.where("dur = 50")), "cluster_id") == [0, 0]
    assert cluster_by_shape(flows_df.limit(0)).isEmpty()


def test_out_of_distribution_flows_rank_first(spark, tmp_path):
    rng = Random(8)
    training_flows = [
        make_separable_flow(
            category, sbytes=rng.randrange(900, 1100), sttl=rng.randrange(60, 65)
        )
        for category in ["Normal", "DoS"] * 100
    ]
    baseline_flow = training_flows[0]
    live_payloads = [
        make_payload(baseline_flow, sbytes=10**9),
        make_payload(baseline_flow, proto="never seen"),
        make_payload(baseline_flow),
        make_payload(baseline_flow, dur=None, rate=math.nan),
        make_payload(baseline_flow, swin=None),
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(live_payloads)
    ]
    data_dir = write_tables(
        tmp_path, labeled_flows=training_flows, flow_messages=messages
    )
    sbytes_outlier, unseen_proto, *inliers = (
        novel_flow_scores(spark, data_dir).orderBy("position").collect()
    )
    assert (
        sbytes_outlier.position,
        sbytes_outlier.msg_offset,
        sbytes_outlier.oddest_feature,
    ) == (1, 0, "sbytes")
    assert (
        unseen_proto.position,
        unseen_proto.msg_offset,
        unseen_proto.oddest_feature,
    ) == (2, 1, "proto")
    assert {row.msg_offset for row in inliers} == {2, 3}
    assert all(row.novelty_score < 0.5 for row in inliers)
