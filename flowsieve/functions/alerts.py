"""Column expressions for alert messages and their delivery status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

from flowsieve.functions.times import format_millis

# Recipients and their email filters depend on this exact wording.
SUBJECT_FORMAT = "[ALERT] %s detected \u2014 severity %s"
BODY_HEADLINE = "THREAT DETECTED"
BODY_FIELDS = (
    "log_id",
    "threat_label",
    "severity",
    "protocol",
    "service",
    "state",
    "attack_cat",
    "ingestion_time",
)
FIELD_LABEL_WIDTH = 15

DELIVERED_OUTCOMES = ("sent", "logged")


def alert_subject() -> Column:
    """Build the alert subject line for a stored flow."""
    return format_string(SUBJECT_FORMAT, "threat_label", "severity")


def alert_body() -> Column:
    """Build the alert body for a stored flow: a headline, a blank line and one line per field."""
    values = {field: col(field) for field in BODY_FIELDS}
    values["protocol"] = col("proto")
    values["ingestion_time"] = format_millis(col("ingestion_time"))
    lines = (
        concat(lit(f"{field}:".ljust(FIELD_LABEL_WIDTH)), coalesce(value, lit("None")))
        for field, value in values.items()
    )
    return concat_ws("\n", lit(BODY_HEADLINE), lit(""), *lines)


def alert_columns(recipient: str | None) -> dict[str, Column]:
    """Build the alert columns: queue an email if there is a recipient and the subject is safe, otherwise log only."""
    should_email = lit(bool(recipient)) & ~has_header_injection()
    return {
        "subject": alert_subject(),
        "body": alert_body(),
        "delivery": when(should_email, "queue").otherwise("log"),
        "recipient": when(should_email, lit(recipient)).cast("string"),
    }


def has_header_injection() -> Column:
    """Check the subject for line breaks that could inject email headers. Size limits are left to the mailer."""
    return alert_subject().rlike(r"[\r\n]")


def is_delivered() -> Column:
    """Check whether an attempt in the delivery log succeeded (sent or logged)."""
    return col("outcome").isin(*DELIVERED_OUTCOMES)
