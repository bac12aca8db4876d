"""Parse CSV capture lines into typed flows and encode them as messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline_outer,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from flowsieve.functions.expressions import (
    split_codegen,
    prevent_inlining,
    lookup_by_index,
)
from flowsieve.functions.flow_csv import (
    TYPES_BY_WIDTH,
    is_well_formed,
    narrowest_type,
    split_fields,
    cast_field,
)
from flowsieve.functions.flow_json import encode_flow
from flowsieve.functions.times import (
    wall_clock_timestamp,
    format_instant,
    datetime_to_utc,
    parse_instant,
)
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.operators.ranking import (
    block_id,
    with_global_row_number,
    with_running_total,
)
from flowsieve.schemas import CAPTURE_LINE, FLOW, LINE_ID, OK, columns_of_type
from flowsieve.session import materialize_as_parquet, checkpoint


def _split_data_lines(lines: DataFrame) -> DataFrame:
    fields = prevent_inlining(split_fields(col("line_text")))
    return lines.filter(col("line_no") > 1).withColumn("fields", fields)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line, adding ``status`` and the typed flow columns.

    The status is ``field_count`` if the line has the wrong number of fields, ``bad_number`` if a numeric
    field is invalid, and ``ok`` otherwise. The flow columns are null unless the status is ``ok``.
    """
    flow_struct = struct(
        *(
            cast_field(f"fields[{i}]", FLOW[name]).alias(name)
            for i, name in enumerate(FLOW)
        )
    )
    integer_cols = columns_of_type(FLOW, "int", "bigint")
    out_of_range = expr(
        " OR ".join(
            f"flow.{name} IS NULL AND fields[{i}] != ''"
            for i, name in enumerate(FLOW)
            if name in integer_cols
        )
    )
    status = (
        when(size("fields") != len(FLOW), "field_count")
        .when(col("flow").isNull() | out_of_range, "bad_number")
        .otherwise(OK)
    )
    return (
        _split_data_lines(lines)
        .withColumn(
            "flow",
            split_codegen(
                when(is_well_formed(col("line_text"), FLOW.values()), flow_struct)
            ),
        )
        .select(*CAPTURE_LINE, "flow", split_codegen(status).alias("status"))
        .withColumn("status", prevent_inlining(col("status")))
        .select(
            *CAPTURE_LINE,
            "status",
            inline_outer(when(col("status") == OK, array("flow"))),
        )
    )


def filter_valid_flows(lines: DataFrame) -> DataFrame:
    """Return the lines that match the schema as flows, with their file name and line number."""
    return parse_lines(lines).filter(col("status") == OK).select(*LINE_ID, *FLOW)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column per file, and flag types wider than the declared one.

    Uses every line with the expected field count, except repeats of the file's own header. There may be
    many files but few distinct headers, so lines matching any header are aggregated separately, and only
    the aggregates are joined to the per-file headers.
    """
    headers = lines.filter(col("line_no") == 1).selectExpr(
        "file_name", "line_text AS header", "true AS is_own"
    )
    distinct_headers = broadcast_if_small(headers.select("header").distinct())
    declared_type = lookup_by_index(FLOW.values(), col("at"))
    inferred_width = coalesce("width", lit(TYPES_BY_WIDTH.index("string")))
    declared_width = array_position(lit(list(TYPES_BY_WIDTH)), declared_type) - 1
    return (
        lines.join(distinct_headers, col("line_text") == col("header"), "left")
        .transform(_split_data_lines)
        .filter(size("fields") == len(FLOW))
        .select("file_name", "header", posexplode("fields").alias("at", "field"))
        .groupBy("file_name", "header", "at")
        .agg(
            F.max(narrowest_type(col("field"))).alias("width"),
            count_if(col("field") == "").alias("empty_fields"),
        )
        .join(headers, ["file_name", "header"], "left")
        .filter(col("is_own").isNull())
        .groupBy("file_name", "at")
        .agg(F.max("width").alias("width"), F.sum("empty_fields").alias("empty_fields"))
        .select(
            "file_name",
            lookup_by_index(FLOW, col("at")).alias("column_name"),
            lookup_by_index(TYPES_BY_WIDTH, inferred_width).alias("inferred_type"),
            declared_type.alias("declared_type"),
            "empty_fields",
            (inferred_width > declared_width).alias("too_wide"),
        )
    )


def with_row_index(flows: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index`` within each file, ordered by line number.

    Each block of 64 lines has a bitmap marking which lines are flows. The flows are not shuffled as
    long as the bitmaps are small enough to broadcast.
    """
    bucketed = flows.withColumn("_block", shiftright("line_no", 6))
    bitmaps = bucketed.groupBy("file_name", "_block").agg(
        expr("bit_or(shiftleft(1L, line_no & 63)) AS _flows")
    )
    totals = with_running_total(
        bitmaps,
        "_total",
        bit_count("_flows"),
        ["_block"],
        ["file_name"],
        block_id("_block"),
    )
    row_index = expr("_total - bit_count(shiftrightunsigned(_flows, line_no & 63))")
    joined = bucketed.join(
        broadcast_if_small(checkpoint(totals)), ["file_name", "_block"]
    )
    return joined.select(*flows.columns, row_index.alias("row_index"))


def to_messages(
    indexed_flows: DataFrame, pass_time: datetime | None = None, pass_no: int = 1
) -> DataFrame:
    """Encode flows as messages keyed by log id, with file name, line number and pass number as headers.

    By default, the log id is the row index and each message is timestamped when it is encoded. If
    ``pass_time`` is given, it is used as the timestamp and the id is ``<row index>-<Unix second>``, so
    flows republished at a different time do not overwrite earlier ones in the harmful store.
    """
    log_id = col("row_index")
    sent_at = format_instant(wall_clock_timestamp())
    if pass_time is not None:
        pass_time = datetime_to_utc(pass_time)
        log_id = concat(log_id.cast("string"), lit(f"-{int(pass_time.timestamp())}"))
        sent_at = lit(pass_time.isoformat())
    headers_expr = f"map('file_name', file_name, 'line_no', string(line_no), 'pass_no', '{pass_no}')"
    return indexed_flows.withColumn("_sent_at", sent_at).select(
        log_id.cast("string").alias("msg_key"),
        encode_flow(log_id, col("_sent_at")).alias("msg_value"),
        expr(headers_expr).alias("msg_headers"),
    )


def summarize_publish_progress(published: DataFrame, batch_size: int) -> DataFrame:
    """Summarize decoded messages in batches of ``batch_size`` by send time, including any final partial batch."""
    send_times = materialize_as_parquet(
        published.select(parse_instant("producer_timestamp").alias("sent_at"))
    )
    total = lit(send_times.count()).cast("bigint")
    return (
        with_global_row_number(send_times, "position", ["sent_at"])
        .groupBy(expr(f"(position - 1) DIV {batch_size}").alias("mark"))
        .agg(
            F.max("position").alias("sent"),
            total.alias("total"),
            (F.max("position") == total).alias("finished"),
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count_distinct("sent_at").alias("distinct_times"),
        )
        .drop("mark")
    )
