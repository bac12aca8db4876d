"""Pack tokenized documents into fixed-length training sequences, splitting only oversized documents.

Spark computes a histogram of piece lengths, and ``packing_plan`` fits packing patterns to it.
A join then assigns the n-th piece of each length to the n-th planned position for that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowsieve.llm.batches import Columns, map_batches, split_text_batches
from flowsieve.llm.bpe import BytePairCodec
from flowsieve.llm.columns import whole_text
from flowsieve.llm.packing_plan import Slot, plan_patterns, slots
from flowsieve.llm.spans import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from flowsieve.operators.ranking import with_row_number
from flowsieve.session import materialize_as_parquet, create_small_dataframe

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append the separator, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields just the
    separator, a null ``doc_id`` is preserved, and duplicate rows produce duplicate pieces.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            ids, token_counts = broadcast_codec.value.encode(batch["text"])
            ids = np.insert(
                ids, lengths_to_offsets(token_counts)[1:], separator_id
            ).astype("<u4")
            piece_counts = token_counts // capacity + 1
            first_lengths = token_counts % capacity + 1
            row_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.where(piece_idx == 0, first_lengths[row_idx], capacity)
            starts = first_lengths[row_idx] + piece_idx * capacity - lengths
            yield batch["doc_id"].take(
                row_idx
            ), piece_idx, starts, lengths, to_binary_array(
                ids, 4 * lengths_to_offsets(lengths)
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs.select("doc_id", whole_text().alias("text")), encode_and_split, schema
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, preserving other columns.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in row
    hash order, so the result is independent of partitioning. Duplicate rows each get their own position.
    Raises ``ValueError`` if a length is null or outside ``[1, capacity]``. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    payload_df = pieces.drop("sequence_id", "offset")
    materialized_df = materialize_as_parquet(
        payload_df.select(col("length").cast("bigint"), struct("*").alias("row"))
    )

    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized_df.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )

    # Safe to broadcast: the plan has at most a few dozen slots per possible length, regardless of piece count.
    planned_slots = list(slots(plan_patterns(histogram)))
    plan_df = create_small_dataframe(
        pieces.sparkSession, planned_slots, dict.fromkeys(Slot._fields, "bigint")
    )
    ranked_df = with_row_number(
        materialized_df.withColumn("draw", xxhash64("row")),
        "rank",
        ["draw"],
        ["length"],
        first=0,
    )
    return (
        ranked_df.join(broadcast(plan_df), "length")
        .withColumn("place", col("rank") - col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate assigned pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
