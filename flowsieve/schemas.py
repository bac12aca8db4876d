"""Schemas for all datasets the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]
"""Ordered mapping of column name to Spark SQL type."""

# A network flow, in capture file column order. The s and d prefixes mean source and destination.
FLOW = {
    "id": "bigint",
    "dur": "double",
    "proto": "string",
    "service": "string",
    "state": "string",
    "spkts": "int",
    "dpkts": "int",
    "sbytes": "bigint",
    "dbytes": "bigint",
    "rate": "double",
    "sttl": "int",
    "dttl": "int",
    "sload": "double",
    "dload": "double",
    "sloss": "int",
    "dloss": "int",
    "sinpkt": "double",
    "dinpkt": "double",
    "sjit": "double",
    "djit": "double",
    "swin": "int",
    "stcpb": "bigint",
    "dtcpb": "bigint",
    "dwin": "int",
    "tcprtt": "double",
    "synack": "double",
    "ackdat": "double",
    "smean": "int",
    "dmean": "int",
    "trans_depth": "int",
    "response_body_len": "int",
    "ct_srv_src": "int",
    "ct_state_ttl": "int",
    "ct_dst_ltm": "int",
    "ct_src_dport_ltm": "int",
    "ct_dst_sport_ltm": "int",
    "ct_dst_src_ltm": "int",
    "is_ftp_login": "int",
    "ct_ftp_cmd": "int",
    "ct_flw_http_mthd": "int",
    "ct_src_ltm": "int",
    "ct_srv_dst": "int",
    "is_sm_ips_ports": "int",
    "attack_cat": "string",
    "label": "int",
}

CATEGORICAL_FEATURES = ("proto", "service", "state")
NUMERIC_FEATURES = tuple(
    name
    for name in FLOW
    if name not in ("id", "attack_cat", "label", *CATEGORICAL_FEATURES)
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Cleaning imputes the basic measures (dur to djit). A flow missing any other numeric feature is not classified.
BASIC_MEASURES = NUMERIC_FEATURES[:16]
REQUIRED_FEATURES = NUMERIC_FEATURES[16:]

# The JSON message payload: a flow plus two fields added by the producer.
MESSAGE_FIELDS = FLOW | {"log_id": "string", "producer_timestamp": "string"}

MESSAGE_ID = {"msg_partition": "int", "msg_offset": "bigint"}
MESSAGE = MESSAGE_ID | {
    "msg_time": "timestamp_ntz",
    "msg_key": "string",
    "msg_value": "string",
}
QUARANTINED_MESSAGE = MESSAGE | {"reason": "string", "missing_features": "string"}

LINE_ID = {"file_name": "string", "line_no": "bigint"}
CAPTURE_LINE = LINE_ID | {"line_text": "string"}

# The status of a capture line or document that passed validation.
OK = "ok"

# The flow columns retained after classification.
RECORD = {
    "log_id": "string",
    "id": "bigint",
    "ingestion_time": "timestamp_ntz",
    "producer_timestamp": "string",
    "dur": "double",
    "proto": "string",
    "service": "string",
    "state": "string",
    "spkts": "int",
    "dpkts": "int",
    "sbytes": "bigint",
    "dbytes": "bigint",
    "rate": "double",
    "sttl": "int",
    "dttl": "int",
    "sload": "double",
    "dload": "double",
    "attack_cat": "string",
    "label": "int",
}
STORED_FLOW = RECORD | {
    "threat_label": "string",
    "severity": "string",
    "is_harmful": "boolean",
    "alerted": "boolean",
}

# A stored flow in the search index, where both timestamps are mapped as date fields.
DOCUMENT = STORED_FLOW | {"producer_timestamp": "timestamp_ntz"}

ARRIVAL = {"arrival_no": "bigint"}
PREDICTED_FLOW = ARRIVAL | {"batch_id": "bigint"} | RECORD | {"prediction": "bigint"}
LABEL_MAP = {"label_index": "bigint", "threat_label": "string"}
VERDICT = MESSAGE_ID | STORED_FLOW | {"label_index": "int", "model_version": "int"}

MESSAGE_SCORE = MESSAGE_ID | {
    "log_id": "string",
    "attack_cat": "string",
    "threat_label": "string",
    "confidence": "double",
    "harm_score": "double",
}

ALERT = {
    "log_id": "string",
    "ingestion_time": "timestamp_ntz",
    "threat_label": "string",
    "proto": "string",
    "service": "string",
    "subject": "string",
    "body": "string",
    "delivery": "string",
    "recipient": "string",
    "position": "bigint",
    "poll_no": "bigint",
    "arrival_no": "bigint",
}
ALERT_ATTEMPT = {
    "attempt_id": "bigint",
    "log_id": "string",
    "attempted_at": "timestamp_ntz",
    "outcome": "string",
    "error_text": "string",
}

ROLLUP_KEY = ("rollup_hour", "protocol", "threat_label")
ROLLUP_TEXT_LENGTH = 32
ROLLUP = {
    "rollup_hour": "timestamp_ntz",
    "protocol": "string",
    "threat_label": "string",
    "total_events": "bigint",
    "total_bytes_sent": "double",
    "total_bytes_recv": "double",
    "avg_duration": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def columns_of_type(schema: Schema, *dtypes: str) -> list[str]:
    """List the columns that have one of the given types."""
    return [name for name, dtype in schema.items() if dtype in dtypes]


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns, raising ``ValueError`` if any are missing."""
    input_columns = set(df.columns)
    missing_columns = [name for name in schema if name not in input_columns]
    if missing_columns:
        raise ValueError(f"The input lacks the columns: {', '.join(missing_columns)}")
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )
