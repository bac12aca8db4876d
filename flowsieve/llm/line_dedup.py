"""Deduplicate lines across documents, such as licence notices and menus.

The first pass builds two Bloom filters from the hashes of all lines. The second pass shuffles only
the candidates flagged by the seen-twice filter, confirms duplicates on their full text, and keeps each
in the document with the smallest ``doc_id``. A false positive only costs one extra shuffled line.

The filters grow with the corpus. If they are small enough, the seen-twice filter is broadcast.
Otherwise they stay partitioned across the executors, and the line hashes are shuffled to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sequence,
    split,
    struct,
    transform,
)

from flowsieve.functions.expressions import prevent_inlining
from flowsieve.llm import bloom
from flowsieve.llm.batches import Columns, map_batches, split_text_batches
from flowsieve.llm.columns import row_key, whole_text
from flowsieve.llm.spans import segment_ids, concat_ranges, hash_spans, to_utf8_buffers
from flowsieve.operators.joins import broadcast_if_small, join_skewed
from flowsieve.session import materialize_as_parquet

_WHITE_SPACE = " \t\n\v\f\r"
# Gives a false positive rate of about 1%.
_FILTER_BITS_PER_LINE = 12
# At this multiple of its capacity a filter has a 20% false positive rate, which is still cheaper than a join.
_MAX_OVERLOAD = 3

_ROW_KEY_FIELD = "row struct<doc_id: bigint, text_hash: bigint>"


class _LineKeys(NamedTuple):
    """The lines in a batch whose deduplication key meets the minimum length."""

    row: np.ndarray
    line: np.ndarray
    key: pa.Array
    hashes: np.ndarray


def _extract_line_keys(texts: pa.Array, min_chars: int) -> _LineKeys:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    counts = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_trim(lines.flatten(), _WHITE_SPACE)
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    keys = keys.take(eligible)
    data, offsets = to_utf8_buffers(keys)
    return _LineKeys(
        segment_ids(counts)[eligible],
        concat_ranges(0, counts)[eligible],
        keys,
        hash_spans(data, offsets[:-1], offsets[1:]),
    )


def _select_lines(
    texts: DataFrame,
    min_chars: int,
    predicate: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the lines selected by ``predicate``, which maps a batch and its line hashes to a boolean mask."""

    def filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            keys = _extract_line_keys(batch["text"], min_chars)
            indices = np.flatnonzero(predicate(batch, keys.hashes))
            yield batch["row"].take(keys.row[indices]), keys.line[
                indices
            ], keys.key.take(indices)

    return map_batches(texts, filter_lines, f"{_ROW_KEY_FIELD}, line int, key string")


def _find_candidates_by_broadcast(
    texts: DataFrame, min_chars: int, n_words: int
) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _extract_line_keys(batch["text"], min_chars).hashes
            for batch in split_text_batches(batches)
        )

    seen_twice = texts.sparkSession.sparkContext.broadcast(
        bloom.build_duplicate_filter(texts.select("text"), hash_lines, n_words)
    )
    return _select_lines(
        texts, min_chars, lambda _, hashes: bloom.may_contain(seen_twice.value, hashes)
    )


def _find_candidates_by_join(
    texts: DataFrame, min_chars: int, n_words: int, words_per_partition: int
) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            keys = _extract_line_keys(batch["text"], min_chars)
            yield batch["row"].take(keys.row), keys.hashes.view(np.int64)

    def is_candidate(batch: pa.RecordBatch, hashes: np.ndarray) -> np.ndarray:
        return np.isin(hashes, batch["hashes"].flatten().to_numpy().view(np.uint64))

    probes = materialize_as_parquet(
        map_batches(texts, hash_lines, f"{_ROW_KEY_FIELD}, hash bigint")
    )
    candidates = bloom.filter_duplicate_candidates(
        probes, n_words, words_per_partition, col("row")
    )
    candidates_by_row = candidates.groupBy("row").agg(
        collect_set("hash").alias("hashes")
    )
    return _select_lines(texts.join(candidates_by_row, "row"), min_chars, is_candidate)


def find_duplicate_line_candidates(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """Return possible duplicate lines as ``row`` (a ``row_key``), ``line`` (zero-based) and ``key``.

    The Bloom filters are sized from the line count and have no false negatives. ``max_filter_bytes``
    limits how much of each filter is broadcast or held by one task.
    """
    texts = docs.select(row_key().alias("row"), whole_text().alias("text"))
    n_lines = texts.agg(F.sum(array_size(split("text", "\n")))).first()[0] or 0
    n_words = bloom.filter_word_count(n_lines * _FILTER_BITS_PER_LINE)
    max_words = bloom.filter_word_count(8 * max_filter_bytes)
    if n_words <= _MAX_OVERLOAD * max_words:
        return _find_candidates_by_broadcast(texts, min_chars, min(n_words, max_words))
    return _find_candidates_by_join(texts, min_chars, n_words, max_words)


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for every row.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key of at least ``min_chars`` code points appears in multiple documents,
    only the one with the smallest ``doc_id`` keeps it, including any repeats within that document.
    Null or empty text counts as one empty line. Rows with the same ``doc_id`` are treated as one
    document, and rows with a null ``doc_id`` as one document that sorts last. Texts and lines are
    never truncated. Other columns are ignored, and empty input gives empty output.
    """
    if min_chars < 1:
        raise ValueError(
            "Empty lines cannot be deduplicated: min_chars must be at least 1."
        )
    candidates = materialize_as_parquet(
        find_duplicate_line_candidates(docs, min_chars, max_filter_bytes)
    )
    doc_id = col("row.doc_id")
    canonical_docs = (
        candidates.groupBy("key")
        .agg(
            F.min(doc_id).alias("keeper"),
            F.max(doc_id).alias("last"),
            bool_or(doc_id.isNull()).alias("unnamed"),
        )
        .filter("keeper < last OR (unnamed AND keeper IS NOT NULL)")
        .select("key", "keeper")
    )
    lines_to_drop = materialize_as_parquet(
        join_skewed(candidates, canonical_docs, "key", struct("row", "line"))
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("row")
        .agg(collect_set("line").alias("dropped"))
    )

    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return (
        docs.select("doc_id", row_key().alias("row"), whole_text().alias("text"))
        .join(broadcast_if_small(lines_to_drop), "row", "left")
        .withColumn("lines", prevent_inlining(split("text", "\n")))
        .select(
            "doc_id",
            coalesce(deduplicated_text, "text").alias("text"),
            array_size("lines").cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        )
    )
