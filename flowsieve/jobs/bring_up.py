"""Bootstrap a deployment from capture files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from flowsieve.deployment import Deployment
from flowsieve.jobs.publishing import publish
from flowsieve.jobs.training import train
from flowsieve.model.forest import STANDARD_FOREST, ForestParams
from flowsieve.operators.captures import filter_valid_flows
from flowsieve.session import cached
from flowsieve.streaming.classifier import start_classifier
from flowsieve.streaming.runner import StreamConfig


class BootstrapReport(NamedTuple):
    """Counts of published flows by outcome, and the final row counts of the stores."""

    published: int
    no_proto: int
    incomplete: int
    scored: int
    routed_normal: int
    routed_harmful: int
    normal_rows: int
    harmful_documents: int


def bring_up(
    deployment: Deployment, lines: DataFrame, params: ForestParams = STANDARD_FOREST
) -> BootstrapReport:
    """Create the stores, train a model, start the classifier, publish the flows and report row counts.

    Any stage failure aborts the run. The stream starts before publishing so that it misses no
    messages, and is stopped once it has caught up; ``start_classifier`` resumes it.
    """
    deployment.normal.create()
    deployment.harmful.create()
    # Training and publishing both read these flows. Cache them on disk to leave memory for training.
    with cached(filter_valid_flows(lines), StorageLevel.DISK_ONLY):
        train(lines, deployment.models, params)

        config = StreamConfig(deployment.checkpoint("classifier"), trigger_seconds=1)
        query = start_classifier(
            deployment,
            deployment.topic.stream(config.checkpoint, from_latest=True),
            config,
        )
        try:
            # A Kafka source does not resolve the "latest" offsets until its first trigger.
            query.processAllAvailable()
            published_count = publish(lines, deployment.topic).sent
            query.processAllAvailable()
        finally:
            query.stop()

    quarantine_counts = dict(
        deployment.quarantine.read().groupBy("reason").count().collect()
    )
    verdict_counts = dict(
        deployment.verdicts.read().groupBy("is_harmful").count().collect()
    )
    return BootstrapReport(
        published=published_count,
        no_proto=quarantine_counts.get("no_proto", 0),
        incomplete=quarantine_counts.get("missing_feature", 0),
        scored=sum(verdict_counts.values()),
        routed_normal=verdict_counts.get(False, 0),
        routed_harmful=verdict_counts.get(True, 0),
        normal_rows=deployment.normal.read().count(),
        harmful_documents=deployment.harmful.read().count(),
    )
