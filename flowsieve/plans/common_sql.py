"""Shared CTEs and SQL fragments used to build the queries' ``*_SQL`` statements."""

from __future__ import annotations

from collections.abc import Iterable

from flowsieve.schemas import (
    BASIC_MEASURES,
    FLOW,
    MESSAGE_FIELDS,
    NUMERIC_FEATURES,
    RECORD,
    REQUIRED_FEATURES,
    STORED_FLOW,
)


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def missing(name: str) -> str:
    return f"({name} IS NULL OR isnan({name}::DOUBLE))"


def percentile(value: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate, selecting the value at position ``ceil(percent * n / 100)``."""
    return f"list({value} ORDER BY {value} NULLS LAST)[({percent} * count({value}) + 99) // 100]"


def cleaned_fields(zero_fill_cols: Iterable[str] = BASIC_MEASURES) -> str:
    """Build a SELECT list of message fields with the standard defaults, and 0 for null or NaN in ``zero_fill_cols``."""
    exprs = {name: name for name in MESSAGE_FIELDS}
    exprs |= {name: f"if({missing(name)}, 0, {name})" for name in zero_fill_cols}
    exprs |= {
        "service": "coalesce(service, '-')",
        "state": "coalesce(state, 'UNKNOWN')",
        "attack_cat": "coalesce(attack_cat, 'Normal')",
    }
    return comma_join(f"{expr} AS {name}" for name, expr in exprs.items())


def _json_field(index: int, name: str, dtype: str) -> str:
    if dtype == "string":
        return f"texts[{index}] AS {name}"
    if dtype == "double":
        type_check = f"kinds[{index}] IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    else:
        type_check = f"kinds[{index}] IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {type_check} THEN try_cast(texts[{index}] AS {dtype}) END AS {name}"
    )


def _csv_field(index: int, name: str, dtype: str) -> str:
    if dtype == "string":
        return f"nullif(fields[{index}], '') AS {name}"
    pattern = DOUBLE_PATTERN if dtype == "double" else r"[+-]?\d+(\.0)?"
    value = (
        f"fields[{index}]"
        if dtype == "double"
        else f"split_part(fields[{index}], '.', 1)"
    )
    return f"CASE WHEN regexp_full_match(fields[{index}], '{pattern}') THEN try_cast({value} AS {dtype}) END AS {name}"


DOUBLE_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
STORED_COLUMNS = comma_join(STORED_FLOW)
IS_COMPLETE = (
    f"NOT list_bool_or([{missing('x')} FOR x IN [{comma_join(NUMERIC_FEATURES)}]])"
)
IS_SCORABLE = (
    f"(proto IS NOT NULL AND NOT ({' OR '.join(map(missing, REQUIRED_FEATURES))}))"
)
IS_DELIVERY = "outcome IN ('sent', 'logged')"
HIGH_LABELS = "('Exploits', 'DoS', 'Backdoor', 'Shellcode', 'Worms')"
SEVERITY = f"""
    CASE WHEN threat_label = 'Normal' THEN 'NONE' WHEN threat_label = 'Fuzzers' THEN 'LOW'
         WHEN threat_label IN {HIGH_LABELS} THEN 'HIGH' ELSE 'MEDIUM' END
"""
SUBJECT = "'[ALERT] ' || threat_label || ' detected — severity ' || severity"
PRODUCER_MICROS = r"""
    CASE WHEN regexp_full_match(producer_timestamp,
              '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
         THEN epoch_us(try_cast(producer_timestamp AS TIMESTAMPTZ)) END
"""

STORED_CTE = """
    stored AS (
        SELECT 'normal' AS store_name, * FROM normal_logs
        UNION ALL SELECT 'harmful', * FROM harmful_logs)
"""

ARRIVALS_CTE = f"""
    arrivals AS (
        SELECT arrival_no, {comma_join(RECORD)}, threat_label, {SEVERITY} AS severity,
               threat_label != 'Normal' AS is_harmful, false AS alerted
        FROM (SELECT DISTINCT p.*, coalesce(m.threat_label, 'UNKNOWN') AS threat_label
              FROM predicted_flows p LEFT JOIN label_map m ON label_index = prediction)),
    winners AS (
        SELECT * FROM arrivals WHERE is_harmful AND log_id IS NOT NULL
        QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY log_id))
"""

_JSON_PATHS = str([f"$.{name}" for name in MESSAGE_FIELDS])
DECODED_CTE = f"""
    objects AS MATERIALIZED (
        SELECT *, json_type(object, {_JSON_PATHS}) AS kinds, json_extract_string(object, {_JSON_PATHS}) AS texts
        FROM (SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*[{{]')
                             THEN msg_value END AS object
              FROM flow_messages)),
    decoded AS (
        SELECT *, msg_time AS ingestion_time,
               {comma_join(_json_field(index, *field) for index, field in enumerate(MESSAGE_FIELDS.items(), 1))}
        FROM objects),
    cleaned AS (
        SELECT msg_partition, msg_offset, ingestion_time, {cleaned_fields()}, {IS_SCORABLE} AS scorable
        FROM decoded WHERE proto IS NOT NULL)
"""

_HAS_CAST_FAILURE = " OR ".join(
    f"{name} IS NULL AND fields[{index}] != ''" for index, name in enumerate(FLOW, 1)
)
LINES_CTE = f"""
    split_lines AS MATERIALIZED (
        SELECT *, [if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM flow_csv_lines WHERE line_no > 1),
    typed_lines AS (
        SELECT *, CASE WHEN len(fields) != 45 THEN 'field_count'
                       WHEN {_HAS_CAST_FAILURE} THEN 'bad_number' ELSE 'ok' END AS status
        FROM (SELECT *, {comma_join(_csv_field(index, *field) for index, field in enumerate(FLOW.items(), 1))}
              FROM split_lines)),
    good_lines AS (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_index
        FROM typed_lines WHERE status = 'ok')
"""


def rollup_query(relation: str) -> str:
    """Build the query that aggregates a relation of stored flows into reporting table rows."""
    return f"""
        SELECT date_trunc('hour', ingestion_time) AS rollup_hour, proto AS protocol, threat_label,
               count(*) AS total_events, sum(sbytes)::DOUBLE AS total_bytes_sent,
               sum(dbytes)::DOUBLE AS total_bytes_recv, avg(dur) AS avg_duration
        FROM {relation} WHERE length(proto) <= 32 AND length(threat_label) <= 32 GROUP BY ALL
    """


PENDING_CTE = """
    pending AS (
        SELECT *, row_number() OVER (ORDER BY ingestion_time, log_id) AS position
        FROM harmful_logs WHERE severity = 'HIGH' AND NOT alerted)
"""
