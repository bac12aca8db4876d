"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)


def whole_text(column: Column | str = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def row_key() -> Column:
    """Build a row key from ``doc_id`` and a hash of ``text``, allowing for null or duplicate ids.

    Unlike a row number, the key is deterministic across scans and task retries.
    """
    return struct(col("doc_id"), xxhash64(whole_text()).alias("text_hash"))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(whole_text(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(whole_text(url), "://[^/?#]*([^?#]*)", 1)
