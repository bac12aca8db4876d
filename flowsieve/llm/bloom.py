"""A pair of Bloom filters for hashes seen once and seen twice, built per task and then merged.

All bits of a hash fall in one 64-bit word. A bit is set in the second filter when it is set again in
the first, whether by the same task or another, so duplicate detection has no false negatives.
Filters that are too large for one machine are partitioned and probed with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from flowsieve.llm.batches import Columns, map_batches
from flowsieve.operators.joins import join_skewed

# Offsets of the five 6-bit fields of a hash that select which bits to set in its word.
_BIT_FIELDS = (34, 40, 46, 52, 58)
# Filters are merged in shards of this many words, so that no task reads every other task's whole filter.
_SHARD_WORDS = 1 << 10
_WORDS_PER_BATCH = 1 << 18


def filter_word_count(min_bits: int) -> int:
    """Return the number of 64-bit words needed for ``min_bits``, rounded up to whole shards."""
    return max(1, -(-min_bits // (64 * _SHARD_WORDS))) * _SHARD_WORDS


def _word_indices_and_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros(len(hashes), np.uint64)
    for shift in _BIT_FIELDS:
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return hashes.view(np.int64) % num_words, masks


def _keep_at_most_two_copies(hashes: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(hashes, return_counts=True)
    return np.concatenate([distinct, distinct[counts > 1]])


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible."""
    word_indices, masks = _word_indices_and_masks(hashes, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def add(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to the filter pair. Hashes that share a word are applied sequentially to avoid lost updates."""
    word_indices, masks = _word_indices_and_masks(
        _keep_at_most_two_copies(hashes), len(once)
    )
    while len(word_indices):
        unique_indices, first_positions = np.unique(word_indices, return_index=True)
        twice[unique_indices] |= once[unique_indices] & masks[first_positions]
        once[unique_indices] |= masks[first_positions]
        word_indices = np.delete(word_indices, first_positions)
        masks = np.delete(masks, first_positions)


def build_duplicate_filter(
    df: DataFrame,
    hash_func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    num_words: int,
) -> np.ndarray:
    """Build a Bloom filter containing every hash that occurs more than once across all rows."""

    def build_local_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        once, twice = np.zeros((2, num_words), np.uint64)
        for hashes in hash_func(batches):
            add(once, twice, hashes)
        pairs = np.stack(
            [once.reshape(-1, _SHARD_WORDS), twice.reshape(-1, _SHARD_WORDS)], axis=1
        )
        nonempty_shards = np.flatnonzero(pairs.any(axis=(1, 2)))
        for shard_ids in np.split(
            nonempty_shards, range(256, len(nonempty_shards), 256)
        ):
            yield shard_ids, [pairs[shard].tobytes() for shard in shard_ids]

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, pair in zip(
                batch["shard"].to_pylist(), batch["bits"].to_pylist()
            ):
                once, twice = merged.setdefault(
                    shard, np.zeros((2, _SHARD_WORDS), np.uint64)
                )
                other_once, other_twice = np.frombuffer(pair, np.uint64).reshape(2, -1)
                twice |= other_twice | (once & other_once)
                once |= other_once
        yield list(merged), [twice.tobytes() for _, twice in merged.values()]

    schema = "shard int, bits binary"
    shards = map_batches(
        map_batches(df, build_local_filters, schema).repartition("shard"),
        merge_shards,
        schema,
    ).toArrow()
    bloom_filter = np.zeros((num_words // _SHARD_WORDS, _SHARD_WORDS), np.uint64)
    for shard, bits in zip(shards["shard"].to_pylist(), shards["bits"]):
        bloom_filter[shard] = np.frombuffer(bits.as_buffer(), np.uint64)
    return bloom_filter.ravel()


def filter_duplicate_candidates(
    df: DataFrame, num_words: int, partition_words: int, salt_by: Column
) -> DataFrame:
    """Keep the rows whose ``hash`` may be duplicated, using partitioned Bloom filters.

    Each task builds ``partition_words`` words of both filters. The seen-twice filter becomes a table
    of words that is joined to the input, with hot hashes salted by ``salt_by`` to avoid skew.
    """
    num_partitions = -(-num_words // partition_words)
    word_index = pmod("hash", lit(num_partitions * partition_words))

    def drop_extra_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (_keep_at_most_two_copies(batch["hash"].to_numpy()),) for batch in batches
        )

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        (once, twice), partition_id = np.zeros((2, partition_words), np.uint64), 0
        for batch in batches:
            partition_id = batch["part"][0].as_py()
            add(once, twice, batch["hash"].to_numpy().view(np.uint64))
        for start in range(0, partition_words, _WORDS_PER_BATCH):
            nonzero_indices = start + np.flatnonzero(
                twice[start : start + _WORDS_PER_BATCH]
            )
            yield partition_id * partition_words + nonzero_indices, twice[
                nonzero_indices
            ].view(np.int64)

    hashes_df = map_batches(
        df.select("hash"), drop_extra_copies, "hash bigint"
    ).withColumn("part", (word_index / partition_words).cast("int"))
    seen_twice_df = map_batches(
        hashes_df.repartitionById(num_partitions, "part"),
        build_partition,
        "word bigint, bits bigint",
    )
    all_bits_set = " AND ".join(
        f"bit_get(bits, int(shiftright(hash, {shift}) & 63)) = 1"
        for shift in _BIT_FIELDS
    )
    joined_df = join_skewed(
        df.withColumn("word", word_index), seen_twice_df, "word", salt_by
    )
    return joined_df.filter(all_bits_set).select(df.columns)
