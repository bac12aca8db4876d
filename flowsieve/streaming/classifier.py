"""Streaming jobs that classify flows and route them to the normal and harmful stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, get, lit, when
from pyspark.sql.streaming import StreamingQuery

from flowsieve.deployment import Deployment
from flowsieve.functions.expressions import prevent_inlining
from flowsieve.functions.flows import is_scorable
from flowsieve.functions.verdicts import verdict_columns
from flowsieve.jobs.routing import RoutingCounts, route_batch, routing_aggregates
from flowsieve.operators.balance import repartition_to_cores
from flowsieve.operators.labeling import arrival_version, message_version
from flowsieve.operators.messages import decode, scorable, find_unscorable_messages
from flowsieve.operators.versions import VERSION
from flowsieve.schemas import MESSAGE_ID, STORED_FLOW
from flowsieve.session import cached
from flowsieve.streaming.runner import StreamConfig

_MAX_PARTITIONS = 1 << 20
_COMPRESSED_CACHE = "spark.sql.inMemoryColumnarStorage.compressed"


def start_classifier(
    site: Deployment, messages: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Decode, clean and classify a stream of messages, and route each flow to its store.

    The current model is loaded once, so a newer one takes effect on restart. Each batch's verdicts
    are saved first and the stores are written from that copy, so the model scores each flow once
    and a batch replayed under a newer model is routed the same way.
    """
    model = site.models.load()
    output_columns = verdict_columns() | {"model_version": lit(model.version)}

    def score_and_route(flows: DataFrame, batch_name: str) -> None:
        observation = Observation()
        verdicts = (
            model.score(scorable(flows))
            .withColumns(output_columns)
            .observe(observation, *routing_aggregates())
        )
        # A replayed batch writes no verdicts, so routing has to count the saved ones.
        counts = (
            RoutingCounts(**observation.get)
            if site.verdicts.append(verdicts, batch_name)
            else None
        )
        route_batch(
            site,
            site.verdicts.read_batch(batch_name),
            message_version(),
            batch_name,
            counts,
        )

    def classify_batch(batch_df: DataFrame, batch_name: str) -> None:
        # A cached batch is bounded and short-lived, so it is not worth compressing.
        # The setting only affects the stream's own session.
        conf = batch_df.sparkSession.conf
        conf.set(_COMPRESSED_CACHE, conf.get(_COMPRESSED_CACHE, "false"))
        # Only quarantined rows need the raw payload, so null it out for the rest before caching.
        quarantine_payload = prevent_inlining(when(~is_scorable(), col("msg_value")))
        with cached(
            decode(repartition_to_cores(batch_df, MESSAGE_ID)).withColumn(
                "msg_value", quarantine_payload
            )
        ) as flows:
            scorable_count, unscorable_count = flows.agg(
                count_if(is_scorable()), count_if(~is_scorable())
            ).first()
            if unscorable_count:
                site.quarantine.append(find_unscorable_messages(flows), batch_name)
            if scorable_count:
                score_and_route(flows, batch_name)

    return run.for_every_batch(messages, classify_batch)


def verdicts_with_storage_status(site: Deployment) -> DataFrame:
    """Return all classifier verdicts, with an ``is_stored`` flag for flows that are currently in a store."""
    # A document's version holds the timestamp, partition and offset of its source message.
    stored_ids = site.harmful.scan().select(
        get(f"{VERSION}.rest", 0).alias("msg_partition"),
        get(f"{VERSION}.rest", 1).alias("msg_offset"),
        lit(True).alias("is_document"),
    )
    is_stored = ~col("is_harmful") | col("is_document").isNotNull()
    verdicts = site.verdicts.read()
    # Normal flows are always stored, so exclude them from the join to avoid its shuffle and sort.
    harmful_df = verdicts.filter("is_harmful").join(
        stored_ids, list(MESSAGE_ID), "left"
    )
    combined_df = harmful_df.unionByName(
        verdicts.filter("NOT is_harmful"), allowMissingColumns=True
    )
    return combined_df.select(*MESSAGE_ID, *STORED_FLOW, is_stored.alias("is_stored"))


def stream_classified_arrivals(site: Deployment) -> DataFrame:
    """Read the classifier's verdicts as a stream of arrivals for downstream jobs.

    An arrival is a stored flow with a unique ``arrival_no``.
    """
    arrival_no = col("msg_offset") * _MAX_PARTITIONS + col("msg_partition")
    return site.verdicts.stream().select(arrival_no.alias("arrival_no"), *STORED_FLOW)


def start_router(
    site: Deployment, arrivals: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Route a stream of already classified arrivals, deduplicating replays however late they arrive."""

    def process_batch(flows: DataFrame, batch_name: str) -> None:
        with cached(flows):
            route_batch(site, flows, arrival_version(), batch_name)

    return run.for_every_batch(
        run.drop_copies(arrivals.select("arrival_no", *STORED_FLOW), "arrival_no"),
        process_batch,
    )
