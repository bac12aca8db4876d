"""Time arithmetic on ``timestamp_ntz`` columns that hold UTC values.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert such values through the session
time zone, which shifts them at DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    pmod,
    reflect,
    replace,
    rpad,
    substring,
    unix_micros,
    when,
)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def datetime_to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def _timestamp_sql(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{datetime_to_utc(moment).replace(tzinfo=None).isoformat()}'"


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return expr(_timestamp_sql(moment))


def timestamp_isin(column: str, timestamps: Collection[datetime]) -> Column:
    """Check whether a timestamp column equals any of the given timestamps."""
    return (
        expr(f"{column} IN ({', '.join(map(_timestamp_sql, timestamps))})")
        if timestamps
        else lit(False)
    )


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + interval(_MICROSECOND) * unix_micros(instant)


def wall_clock_timestamp() -> Column:
    """Return the processing time of each row, unlike ``current_timestamp``, which is fixed per query."""
    return to_utc_ntz(
        reflect(lit("java.time.Instant"), lit("now")).cast("timestamp_ltz")
    )


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with the offset ``+00:00``."""
    return concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of the given hour of a date."""
    return day.cast("timestamp_ntz") + interval(timedelta(hours=1)) * hour


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(col(column).cast("date"), F.hour(column))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    micros = epoch_micros(timestamp)
    width_micros = lit(max(width // _MICROSECOND, 1))
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def format_millis(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating sub-millisecond digits."""
    text = timestamp.cast("string")
    return concat(text.substr(1, 19), lit("."), rpad(text.substr(21, 3), 3, "0"))


def truncate_to_millis(timestamp: Column) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp - interval(_MICROSECOND) * pmod(epoch_micros(timestamp), lit(1000))


def parse_instant(column: str) -> Column:
    """Parse an ISO 8601 string with an offset (``Z`` or ``+HH:MM``) into a UTC timestamp.

    Returns null for any other format and for invalid dates.
    """
    text = col(column)
    is_utc = text.endswith("Z")
    local_time = left(text, length(text) - when(is_utc, 1).otherwise(6))
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = interval(timedelta(minutes=1)) * when(is_utc, 0).otherwise(sign * minutes)
    return when(text.rlike(_ISO_INSTANT), local_time.try_cast("timestamp_ntz") - offset)
