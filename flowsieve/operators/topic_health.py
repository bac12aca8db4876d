"""Topic health checks: message quality, offset gaps, partition skew, outages and ingestion lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    json_object_keys,
    lit,
    map_keys,
    max_by,
    min_by,
    octet_length,
    posexplode,
    struct,
    when,
)

from flowsieve.functions.expressions import (
    isolate_evaluation,
    prevent_inlining,
    lookup_by_index,
)
from flowsieve.functions.flow_json import parse_top_level_entries
from flowsieve.functions.times import (
    hour_start,
    parse_instant,
    seconds_between,
    time_bucket,
)
from flowsieve.operators.messages import decode
from flowsieve.operators.quantiles import exact_percentiles
from flowsieve.operators.ranking import block_id
from flowsieve.schemas import MESSAGE_FIELDS, columns_of_type
from flowsieve.session import checkpoint

FIELD_STATES = ("absent", "json_null", "mistyped", "nan_values", "valid")


def field_quality(messages: DataFrame) -> DataFrame:
    """Count JSON objects by field state (see ``FIELD_STATES``) for every schema field."""
    # Re-parse a message to diagnose the cause only if one of its fields decodes to null or NaN.
    invalid_conditions = [f"{name} IS NULL" for name in MESSAGE_FIELDS]
    invalid_conditions += [
        f"isnan({name})" for name in columns_of_type(MESSAGE_FIELDS, "double")
    ]
    has_invalid_field = col("_is_flawed")
    all_valid = lit([FIELD_STATES.index("valid")] * len(MESSAGE_FIELDS))
    states = when(
        has_invalid_field, array(*map(_field_state, MESSAGE_FIELDS))
    ).otherwise(all_valid)
    state_counts_df = (
        decode(messages)
        .withColumn(
            "_is_flawed", prevent_inlining(expr(" OR ".join(invalid_conditions)))
        )
        .withColumn(
            "_entries",
            prevent_inlining(
                when(has_invalid_field, parse_top_level_entries(col("msg_value")))
            ),
        )
        .filter(~has_invalid_field | col("_entries").isNotNull())
        .select(isolate_evaluation(states).alias("states"))
        .groupBy("states")
        .count()
        .select(posexplode("states").alias("field", "state"), "count")
    )
    all_fields_df = messages.sparkSession.range(0, len(MESSAGE_FIELDS), numPartitions=1)
    count_exprs = (
        F.sum(when(col("state") == code, col("count")).otherwise(0)).alias(state)
        for code, state in enumerate(FIELD_STATES)
    )
    return (
        state_counts_df.unionByName(
            all_fields_df.selectExpr("int(id) AS field"), allowMissingColumns=True
        )
        .groupBy(lookup_by_index(MESSAGE_FIELDS, col("field")).alias("field_name"))
        .agg(*count_exprs)
    )


def _field_state(name: str) -> Column:
    absent, json_null, mistyped, nan, valid = range(len(FIELD_STATES))
    non_null_state = (
        f"if(isnan({name}), {nan}, {valid})"
        if MESSAGE_FIELDS[name] == "double"
        else valid
    )
    return expr(f"""CASE WHEN {name} IS NOT NULL THEN {non_null_state}
                 WHEN _entries['{name}'] IS NOT NULL THEN {mistyped}
                 WHEN map_contains_key(_entries, '{name}') THEN {json_null}
                 ELSE {absent} END""")


def sightings() -> list[Column]:
    """Return aggregate expressions for the message count and the first and last message times."""
    return [
        count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    ]


def unknown_fields(messages: DataFrame) -> DataFrame:
    """List the top-level JSON keys that decoding ignores because they are not in the schema."""
    keys = explode_outer(map_keys(parse_top_level_entries(col("msg_value"))))
    # json_object_keys costs half as much as parsing entries but fails on unquoted NaN, so it is only a pre-filter.
    unknown_keys = array_except(
        json_object_keys("msg_value"), lit(list(MESSAGE_FIELDS))
    )
    return (
        messages.filter(~array_size(unknown_keys).eqNullSafe(0))
        .select("msg_time", keys.alias("field_name"))
        .filter(~col("field_name").isin(*MESSAGE_FIELDS))
        .groupBy("field_name")
        .agg(*sightings())
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    A topic has few partitions, which limits parallelism, so consecutive messages are compared within
    offset blocks. The last message of each block is then compared with the first of the next.
    """
    message = struct("msg_offset", "msg_time")
    blocks_df = messages.select(
        "msg_partition", "msg_offset", "msg_time", block_id("msg_offset").alias("block")
    )
    within_block_pairs_df = blocks_df.select(
        "msg_partition",
        F.lag(message).over(
            Window.partitionBy("block", "msg_partition").orderBy("msg_offset")
        ),
        message,
    )
    block_bounds_df = blocks_df.groupBy("msg_partition", "block").agg(
        struct(F.min("msg_offset"), min_by("msg_time", "msg_offset")).alias("first"),
        struct(F.max("msg_offset"), max_by("msg_time", "msg_offset")).alias("last"),
    )
    cross_block_pairs_df = block_bounds_df.select(
        "msg_partition",
        F.lag("last").over(Window.partitionBy("msg_partition").orderBy("block")),
        "first",
    )
    return (
        within_block_pairs_df.union(cross_block_pairs_df)
        .toDF("msg_partition", "before", "after")
        .selectExpr(
            "msg_partition",
            "before.msg_offset + 1 AS first_missing",
            "after.msg_offset - 1 AS last_missing",
            "after.msg_offset - before.msg_offset - 1 AS missing_offsets",
            "before.msg_time AS time_before",
            "after.msg_time AS time_after",
        )
        .filter(col("missing_offsets") > 0)
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's hourly load, share of that hour's messages, and most frequent key."""
    group_cols = ["hour_start", "msg_partition"]
    key_stats_df = (
        messages.withColumn("hour_start", hour_start("msg_time"))
        .groupBy(*group_cols, "msg_key")
        .agg(count("*").alias("count"), F.sum(octet_length("msg_value")).alias("bytes"))
    )
    top_key = F.min(
        when(
            col("msg_key").isNotNull(), struct((-col("count")).alias("rank"), "msg_key")
        )
    )
    return key_stats_df.groupBy(*group_cols).agg(
        F.sum("count").alias("messages"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        (
            F.sum("count")
            / F.sum(F.sum("count")).over(Window.partitionBy("hour_start"))
        ).alias("hour_share"),
        top_key["msg_key"].alias("top_key"),
        coalesce(-top_key["rank"], lit(0)).alias("top_key_messages"),
    )


def find_outages(
    flows: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find ingestion gaps longer than ``gap_threshold`` between consecutive stored flows.

    Such a gap cannot fit within a time bucket of that width, so only each bucket's first and last
    timestamps are compared. The number of buckets is bounded by the time range, not the row count.
    """
    buckets_df = flows.groupBy(
        time_bucket(col("ingestion_time"), gap_threshold).alias("cell")
    ).agg(
        F.min("ingestion_time").alias("first_time"),
        F.max("ingestion_time").alias("last_time"),
    )
    gap_start = F.lag("last_time").over(Window.orderBy("cell"))
    return (
        buckets_df.select(
            gap_start.alias("silent_since"), col("first_time").alias("resumed_at")
        )
        .withColumn(
            "silent_seconds", seconds_between(col("silent_since"), col("resumed_at"))
        )
        .filter(col("silent_seconds") > gap_threshold.total_seconds())
    )


def hourly_lag(flows: DataFrame) -> DataFrame:
    """Compute hourly statistics for publish-to-ingestion lag, in seconds.

    Flows without a parseable producer timestamp are counted separately. A negative lag means the
    producer's clock is ahead; these flows are also counted, and remain in the statistics.
    """
    lag = seconds_between(parse_instant("producer_timestamp"), col("ingestion_time"))
    # Checkpoint to avoid re-parsing producer timestamps in each of the three passes below.
    lags_df = checkpoint(
        flows.select(
            hour_start("ingestion_time").alias("ingestion_hour"), lag.alias("lag")
        )
    )
    hourly_stats_df = lags_df.groupBy("ingestion_hour").agg(
        count("*").alias("flows"),
        count_if(col("lag").isNull()).alias("unreadable"),
        count_if(col("lag") < 0).alias("clock_ahead"),
        avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )
    p95_df = exact_percentiles(lags_df, ["ingestion_hour"], "lag", [95])
    return hourly_stats_df.join(p95_df, "ingestion_hour", "left").selectExpr(
        "ingestion_hour",
        "flows",
        "unreadable",
        "clock_ahead",
        "avg_lag_seconds",
        "percentiles[0] AS p95_lag_seconds",
        "max_lag_seconds",
    )
