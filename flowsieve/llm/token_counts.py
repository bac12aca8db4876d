"""Compute exact token counts for documents of any length by aligning overlapping chunks.

Long documents are split into overlapping chunks that are encoded in parallel. Tokens near a chunk boundary
may be wrong, so adjacent chunks are spliced at a token that has the same ID and offset in both.

This splice is exact. A token sequence is the BPE encoding of its text if and only if each adjacent
pair is unchanged when re-encoded on its own: the first merge across any boundary would also happen
within that pair. All pairs up to the shared token come from the left chunk's encoding, and all later
pairs from the right chunk's, so every pair is stable. If any overlap has no shared token, the document
is retried with a larger overlap, in the worst case until it fits in a single chunk.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_remove,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    octet_length,
    sequence,
    size,
)
from sentencepiece import SentencePieceProcessor

from flowsieve.llm.batches import (
    Columns,
    map_batches,
    split_text_batches,
    make_text_udf,
)
from flowsieve.llm.columns import row_key, whole_text
from flowsieve.operators.joins import broadcast_if_small
from flowsieve.session import SHUFFLE_PARTITIONS, materialize_as_parquet

_WIDENING = 16

# Repeated spaces, a ligature and a rare character. Offsets are unusable if the model alters or drops any of them.
_PROBE = "  a  ﬁ\n\U0010fffd "


class _Encoder:
    """Wraps a SentencePiece BPE model and stores the number of characters that start in each token."""

    def __init__(self, model: bytes) -> None:
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.widths = np.array(
            [self._width(token_id) for token_id in range(self.pieces.get_piece_size())]
        )

    def _width(self, token_id: int) -> int:
        token = self.pieces.id_to_piece(token_id)
        if self.pieces.is_byte(token_id):
            return int(int(token.strip("<>"), 16) & 0xC0 != 0x80)
        return len(token)

    def seams(
        self, chunk: str, start: int, step: int, overlap: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return a chunk's token count and alignment keys for tokens starting in its leading and trailing overlaps.

        A key packs a token's ID and its offset in the document. It is -1 where splicing is not allowed:
        at the dummy prefix space added by the model, and inside a multi-byte character.
        """
        ids = np.array(self.pieces.encode(chunk), np.int64)
        widths = self.widths[ids]
        offsets = len(chunk) - np.cumsum(widths[::-1])[::-1]
        alignment_keys = np.where(
            (offsets >= 0) & (widths > 0),
            (start + offsets) * len(self.widths) + ids,
            -1,
        )
        return (
            len(ids),
            alignment_keys[offsets < overlap],
            alignment_keys[offsets >= step],
        )


@functools.lru_cache(maxsize=2)
def _get_encoder(model: bytes) -> _Encoder:
    return _Encoder(model)


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    ``n_tokens`` is the SentencePiece BPE token count of the full ``text``, excluding BOS and EOS tokens,
    regardless of chunk size. Null or empty text has 0 tokens, and a null ``doc_id`` is preserved.
    Texts of up to ``chunk_chars`` bytes are counted map-side; only longer texts are shuffled.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    spark = docs.sparkSession
    model_bytes = Path(model_path).read_bytes()
    tokenizer = _get_encoder(model_bytes).pieces
    if tokenizer.decode(tokenizer.encode(_PROBE)) != _PROBE:
        raise ValueError(
            "The model must keep text as it is: no normalisation, and bytes for unknown characters."
        )
    broadcast_model = spark.sparkContext.broadcast(model_bytes)

    def count_unchunked_tokens(texts: pa.Array) -> list[int]:
        encode = _get_encoder(broadcast_model.value).pieces.encode
        return [len(encode(text)) for text in texts.to_pylist()]

    texts = docs.select("doc_id", whole_text().alias("text"))
    n_bytes = octet_length("text").cast("bigint")
    n_tokens = make_text_udf(spark, count_unchunked_tokens, "bigint")("text")
    counts_df = texts.filter(n_bytes <= chunk_chars).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )

    pending_df = texts.filter(n_bytes > chunk_chars).select(
        row_key().withField("n_bytes", n_bytes).alias("key"), "text"
    )
    while True:
        step = max(chunk_chars, overlap)
        merged_df = materialize_as_parquet(
            _merge_chunk_counts(
                _encode_chunks(
                    _cut(pending_df, step, overlap), broadcast_model, step, overlap
                )
            )
        )
        aligned_df = merged_df.filter("aligned").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        counts_df = counts_df.union(
            aligned_df.select("key.doc_id", "key.n_bytes", "n_tokens")
        )
        unaligned_df = merged_df.filter(~col("aligned")).select("key")
        if unaligned_df.isEmpty():
            return counts_df
        pending_df = materialize_as_parquet(
            pending_df.join(broadcast_if_small(unaligned_df), "key", "left_semi")
        )
        overlap *= _WIDENING


_CHUNK = "key struct<doc_id: bigint, text_hash: bigint, n_bytes: bigint>, start bigint"


def _cut(texts: DataFrame, step: int, overlap: int) -> DataFrame:
    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            chunks = [
                (row_idx, start, text[start : start + step + overlap])
                for row_idx, text in enumerate(batch["text"].to_pylist())
                for start in range(0, max(len(text) - overlap, 1), step)
            ]
            row_indices, starts, chunk_texts = map(list, zip(*chunks))
            yield batch["key"].take(row_indices), starts, chunk_texts

    # Use an explicit partition count, since encoding is far more expensive than the data size suggests.
    n_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return map_batches(texts, split_into_chunks, f"{_CHUNK}, text string").repartition(
        n_partitions, "key", "start"
    )


def _encode_chunks(
    chunks: DataFrame, model: Broadcast, step: int, overlap: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _get_encoder(model.value)
        for batch in split_text_batches(batches):
            texts_with_starts = zip(
                batch["text"].to_pylist(), batch["start"].to_pylist()
            )
            chunk_results = [
                encoder.seams(text, start, step, overlap)
                for text, start in texts_with_starts
            ]
            yield batch["key"], batch["start"], *map(list, zip(*chunk_results))

    return map_batches(
        chunks,
        encode_batches,
        f"{_CHUNK}, tokens bigint, head array<bigint>, tail array<bigint>",
    )


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum token counts per document without double-counting overlaps, and flag whether all overlaps aligned."""
    next_head = lead("head").over(Window.partitionBy("key").orderBy("start"))
    first_shared_token = get(array_remove(array_intersect("tail", "next_head"), -1), 0)
    n_tail_dropped = size("tail") - array_position("tail", col("shared")) + 1
    n_head_dropped = array_position("next_head", col("shared")) - 1
    return (
        encoded_chunks.groupBy(*encoded_chunks.columns)
        .agg(count("*").alias("copies"))
        .withColumn("next_head", next_head)
        .withColumn("shared", first_shared_token)
        .groupBy("key")
        .agg(
            F.sum(
                col("tokens") - coalesce(n_tail_dropped + n_head_dropped, lit(0))
            ).alias("n_tokens"),
            bool_and(col("next_head").isNull() | col("shared").isNotNull()).alias(
                "aligned"
            ),
            F.max("copies").alias("copies"),
        )
    )
