"""Map threat labels to a severity and a target store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

NORMAL = "Normal"
UNKNOWN = "UNKNOWN"
ALERT_SEVERITY = "HIGH"

# Threat labels by severity. All other labels, including new or misspelled ones, default to MEDIUM.
LABELS_BY_SEVERITY = {
    "NONE": (NORMAL,),
    "LOW": ("Fuzzers",),
    "HIGH": ("Exploits", "DoS", "Backdoor", "Shellcode", "Worms"),
}
DEFAULT_SEVERITY = "MEDIUM"


def severity_of(label: Column) -> Column:
    """Look up the severity of a threat label by exact match."""
    cases = (
        when(label.isin(*labels), severity)
        for severity, labels in LABELS_BY_SEVERITY.items()
    )
    return coalesce(*cases, lit(DEFAULT_SEVERITY))


def verdict_columns() -> dict[str, Column]:
    """Return the columns derived from ``threat_label`` when a flow is first stored."""
    label = col("threat_label")
    return {
        "severity": severity_of(label),
        "is_harmful": label != NORMAL,
        "alerted": lit(False),
    }


def is_alert_pending(severity: str = ALERT_SEVERITY) -> Column:
    """Check whether a stored flow has exactly this severity and has not been alerted on yet."""
    return (col("severity") == severity) & ~col("alerted")
