"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Convert each document to a count vector by hashing its shingles into groups and counting per group.
2. Assign documents to overlapping buckets (the ``cell`` column) by prefix filtering: any two matching
   documents must share one of their rarest shingles. Each bucket gets its own tree, since a single
   global tree could be neither distributed nor searched in subquadratic time.
3. Prune each bucket to its candidate pairs, using overlap bounds from the count vectors alone.
4. Join the remaining documents' texts to their buckets and verify the candidate pairs.
5. Split buckets that are too large for one task into tiles, and match within each tile first.
   Documents outside the bucket's largest component then probe the other tiles, so no match between
   components is missed.

Every matching pair includes an anchor: a document with the bucket's shingle in its shorter anchor
prefix. Documents that only quote a common passage are not anchors, so a large bucket does not compare
them with each other. A block returns at most one row per document and never emits all its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from flowsieve.llm.batches import (
    Columns,
    map_batches,
    split_text_batches,
    rebatch_by_key,
)
from flowsieve.llm.columns import whole_text
from flowsieve.llm.components import connected_components
from flowsieve.llm.jaccard_blocks import Block, SimilarityParams, pack_counts
from flowsieve.llm.rtree import GROUPS
from flowsieve.llm.shingles import shingle_hashes, sort_within_segments
from flowsieve.llm.spans import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from flowsieve.operators.joins import broadcast_if_small, join_lookup, join_skewed
from flowsieve.session import SHUFFLE_PARTITIONS, materialize_as_parquet

# Size limit for the broadcast list of frequent shingles. The list only affects shingle order, not results.
MAX_FREQUENT_SHINGLES = 1 << 20
# Target number of shingles per tile. Each document adds a fixed overhead of GROUPS.
TILE_SHINGLES = 1 << 18

# A task reports shingles found in at least _MIN_REPEATS documents within _SLICES_PER_COUNT consecutive text slices.
_MIN_REPEATS, _SLICES_PER_COUNT = 3, 12


def _find_frequent_shingles(texts: DataFrame, words: int) -> pd.Series:
    """Return the most frequent shingles in the corpus, with the log2 of their approximate document frequency."""

    def count_repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hashes = (
            shingle_hashes(batch["text"], words)[0]
            for batch in split_text_batches(batches)
        )
        for chunk in itertools.batched(hashes, _SLICES_PER_COUNT):
            shingles, counts = np.unique(
                np.concatenate(chunk).view(np.int64), return_counts=True
            )
            yield shingles[counts >= _MIN_REPEATS], counts[counts >= _MIN_REPEATS]

    grouped = map_batches(
        texts.select("text"),
        count_repeated_shingles,
        "shingle bigint, documents bigint",
    ).groupBy("shingle")
    levels = materialize_as_parquet(
        grouped.agg(
            least(log2(F.sum("documents")), lit(31)).cast("tinyint").alias("level")
        )
    )
    sizes = levels.groupBy("level").count().collect()
    top_levels = [
        level
        for level, _ in sizes
        if sum(n for other, n in sizes if other >= level) <= MAX_FREQUENT_SHINGLES
    ]
    return (
        levels.where(col("level").isin(top_levels))
        .toArrow()
        .to_pandas()
        .set_index("shingle")["level"]
    )


def _build_signatures(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Compute each row's shingle count, per-group ``counts`` and ordered prefix of ``rarest`` shingles.

    ``decisive`` is the anchor prefix length. For any matching pair, the smaller document's anchor
    prefix shares a shingle with the other document's prefix.
    """
    frequent_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, similarity.words)
    )
    threshold = similarity.threshold

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        levels = np.append(frequent_shingles.value.to_numpy(), 0).astype(np.uint64)
        for batch in split_text_batches(batches):
            hashes, sizes = shingle_hashes(batch["text"], similarity.words)
            groups = segment_ids(sizes) * GROUPS + (hashes % np.uint64(GROUPS)).astype(
                np.int64
            )
            counts = np.bincount(groups, minlength=len(sizes) * GROUPS).reshape(
                -1, GROUPS
            )
            level = levels[
                frequent_shingles.value.index.get_indexer(hashes.view(np.int64))
            ]
            by_rarity = sort_within_segments(
                level << np.uint64(59) | hashes >> np.uint64(5), sizes
            ).view(np.int64)
            prefix_sizes, anchor_prefix_sizes = (
                np.minimum(sizes * ratio.numerator // ratio.denominator + 1, sizes)
                for ratio in (1 - threshold, (1 - threshold) / (1 + threshold))
            )
            prefixes = to_list_array(
                by_rarity[concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_sizes)],
                prefix_sizes,
            )
            yield batch["doc_id"], sizes, list(
                map(pack_counts, counts)
            ), prefixes, anchor_prefix_sizes

    schema = "doc_id bigint, n_shingles bigint, counts binary, rarest array<bigint>, decisive int"
    return materialize_as_parquet(map_batches(texts, compute_signatures, schema))


def _assign_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``cell``, ``doc_id`` and ``anchor`` so that every matching pair shares a bucket that one of them anchors.

    A shingle's bucket is keyed by its smallest anchor ``doc_id``, so a group's many shingles map to few buckets.
    """
    exploded = signatures.dropna(subset="doc_id").select(
        "doc_id", "decisive", posexplode("rarest").alias("at", "shingle")
    )
    postings = exploded.select(
        "doc_id", "shingle", (col("at") < col("decisive")).alias("anchor")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.min(when(col("anchor"), col("doc_id"))).alias("cell"),
            count("*").alias("n"),
        )
        .where("n > 1 AND cell IS NOT NULL")
        .drop("n")
    )
    members = join_skewed(
        postings, materialize_as_parquet(shared_shingles), "shingle", col("doc_id")
    )
    return materialize_as_parquet(
        members.groupBy("cell", "doc_id").agg(bool_or("anchor").alias("anchor"))
    )


def _tile_count(n_shingles: Column, tile_shingles: int) -> Column:
    """Return an aggregate expression for the number of tiles a group of documents needs."""
    return least(
        ceil(F.sum(n_shingles + GROUPS) / tile_shingles), ceil(count(n_shingles) / 2)
    )


def _tile_id(tiles: str) -> Column:
    return pmod(xxhash64("cell", "doc_id"), col(tiles))


def _with_tile_counts(
    members: DataFrame, n_shingles: Column, tile_shingles: int
) -> DataFrame:
    large_buckets = (
        members.groupBy("cell")
        .agg(_tile_count(n_shingles, tile_shingles).alias("tiles"))
        .where("tiles > 1")
    )
    return join_lookup(
        members, materialize_as_parquet(large_buckets), "cell", col("doc_id"), "left"
    ).fillna({"tiles": 1})


def _assign_to_blocks(
    members: DataFrame,
    block_id: Column,
    label: str,
    indexed: bool,
    probing: Column | bool,
) -> DataFrame:
    flags = (lit(indexed).alias("indexed"), lit(probing).alias("probing"))
    return members.select(
        "doc_id", block_id.alias("block"), col(label).alias("label"), *flags
    )


def _map_blocks(
    block_rows: DataFrame,
    similarity: SimilarityParams,
    func: Callable[[Block], np.ndarray],
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = (
            func(Block(rows, similarity)) for rows in rebatch_by_key(batches, "block")
        )
        return (
            np.concatenate(chunk, axis=1) for chunk in itertools.batched(results, 1024)
        )

    # Fix the partition count, since a block is far more expensive to process than its size suggests.
    n_partitions = int(block_rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    blocks = (
        block_rows.drop("doc_id")
        .repartition(n_partitions, "block")
        .sortWithinPartitions("block")
    )
    return map_batches(blocks, process_partition, "label bigint, value bigint")


def _refine_buckets(
    buckets: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityParams,
    tile_shingles: int,
) -> DataFrame:
    """Replace each bucket whose count vectors fit in one tile with the connected components of its candidate pairs."""
    members = _with_tile_counts(buckets, lit(0), tile_shingles)
    assignments = _assign_to_blocks(
        members.where("tiles = 1"),
        col("cell"),
        "doc_id",
        indexed=True,
        probing=col("anchor"),
    )
    candidates = _map_blocks(
        assignments.join(signatures.select("doc_id", "counts"), "doc_id"),
        similarity,
        Block.merged_labels,
    )
    groups = candidates.selectExpr(
        "value AS cell", "explode(array(label, value)) AS doc_id", "true AS anchor"
    )
    refined = groups.union(members.where("tiles > 1").select(groups.columns)).groupBy(
        "cell", "doc_id"
    )
    with_signatures = refined.agg(bool_or("anchor").alias("anchor")).join(
        signatures, "doc_id"
    )
    sizes = with_signatures.groupBy(groups.columns).agg(
        F.sum("n_shingles").alias("n_shingles")
    )
    return _with_tile_counts(
        materialize_as_parquet(sizes), col("n_shingles"), tile_shingles
    )


def _assign_within_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its tile. Replicate a quarter to a parent tile to connect duplicates across tiles."""
    tile = _tile_id("tiles")
    replica_tile = when(pmod(F.hash("doc_id"), 4) == 0, floor(tile / 4)).otherwise(tile)
    assignments = members.withColumn(
        "tile", explode(array_distinct(array(tile, replica_tile)))
    )
    return _assign_to_blocks(
        assignments,
        xxhash64("cell", "tile"),
        "doc_id",
        indexed=True,
        probing=col("anchor"),
    )


def _assign_across_tiles(
    build_side: DataFrame, probe_side: DataFrame, label: str, tile_shingles: int
) -> DataFrame:
    """Tile both sides of each bucket and create one block per pair of build tile and probe tile (``party``)."""

    def count_tiles(members: DataFrame, count_col: str) -> DataFrame:
        return members.groupBy("cell").agg(
            _tile_count(col("n_shingles"), tile_shingles).alias(count_col)
        )

    def explode_tile_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    tile_counts = materialize_as_parquet(
        count_tiles(build_side, "tiles").join(
            count_tiles(probe_side, "parties"), "cell"
        )
    )
    build_side, probe_side = (
        join_lookup(members, tile_counts, "cell", col("doc_id"))
        for members in (build_side, probe_side)
    )
    build_side = build_side.withColumn("tile", _tile_id("tiles")).withColumn(
        "party", explode_tile_ids("parties")
    )
    probe_side = probe_side.withColumn("party", _tile_id("parties")).withColumn(
        "tile", explode_tile_ids("tiles")
    )
    block_id = xxhash64("cell", "tile", "party")
    indexed = _assign_to_blocks(
        build_side, block_id, label, indexed=True, probing=False
    )
    return materialize_as_parquet(
        indexed.union(
            _assign_to_blocks(probe_side, block_id, label, indexed=False, probing=True)
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _straggler_seats(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build cross-tile block assignments in which only members outside a bucket's largest component probe.

    Any match between two components involves such a member. Those that are anchors probe all members,
    so the rest only need to probe the largest component's anchors.
    """
    labelled = materialize_as_parquet(
        _with_component(members.drop("tiles"), components)
    )
    sizes = labelled.groupBy("cell", "component_id").count()
    largest = sizes.groupBy("cell").agg(
        F.max(struct("count", "component_id")).component_id.alias("largest")
    )
    labelled = join_lookup(
        labelled, materialize_as_parquet(largest), "cell", col("doc_id")
    )
    is_anchor = col("anchor")
    is_outside_largest = col("component_id") != col("largest")
    probe_anchor_flags = when(
        is_anchor & ~is_outside_largest, lit([True, False])
    ).otherwise(lit([True]))
    build_side = labelled.withColumn("visitor", explode(probe_anchor_flags)).withColumn(
        "cell", xxhash64("cell", "visitor")
    )
    probe_side = labelled.where(is_outside_largest).withColumn(
        "cell", xxhash64("cell", "anchor")
    )
    return _assign_across_tiles(build_side, probe_side, "component_id", tile_shingles)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    The threshold is inclusive. Null text and text without words never match. Rows with the same
    ``doc_id`` are treated as one document and their matches are combined. Rows with a null ``doc_id``
    never match and get a null component. Texts are never truncated. Other columns are ignored, and
    empty input gives empty output. ``tile_shingles`` limits memory per task and does not affect
    the result.
    """
    texts = _select_texts(docs)

    def verify_matches(assignments: DataFrame) -> DataFrame:
        return _map_blocks(
            texts.join(broadcast_if_small(assignments), "doc_id"),
            similarity,
            Block.merged_labels,
        )

    signatures = _build_signatures(texts, similarity)
    members = _refine_buckets(
        _assign_candidate_buckets(signatures), signatures, similarity, tile_shingles
    )
    components = connected_components(verify_matches(_assign_within_tiles(members)))
    if not (tiled_members := members.where("tiles > 1")).isEmpty():
        if not (
            assignments := _straggler_seats(tiled_members, components, tile_shingles)
        ).isEmpty():
            components = connected_components(
                components.union(verify_matches(assignments))
            )
    return _with_component(signatures.select("doc_id", "n_shingles"), components)


def _get_linked_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct texts of each matched document, with their ``digest`` and the component id as ``cell``."""
    sizes = groups.groupBy(col("component_id").alias("cell"), "doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    duplicates = sizes.where("cell != doc_id")
    roots = sizes.join(
        duplicates.select(col("cell").alias("doc_id")).distinct(), "doc_id"
    )
    texts = _select_texts(docs).join(
        broadcast_if_small(materialize_as_parquet(duplicates.unionByName(roots))),
        "doc_id",
    )
    return materialize_as_parquet(
        texts.withColumn("digest", sha2("text", 256)).dropDuplicates(
            ["doc_id", "digest"]
        )
    )


def with_link_counts(
    docs: DataFrame,
    groups: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_links``, the number of other matching documents, to the output of ``find_near_duplicate_groups``.

    Identical texts are compared once and weighted by their count. Pairs are not materialized, but every
    match between distinct texts is verified, so the cost is quadratic in the distinct texts per group.
    A document with several texts is counted once per text and gets the highest count among them.
    """
    doc_texts = _get_linked_texts(docs, groups)
    first_aggs = (first(name).alias(name) for name in ("cell", "n_shingles", "text"))
    distinct_texts = doc_texts.groupBy("digest").agg(
        *first_aggs, count("*").alias("copies")
    )
    variants = materialize_as_parquet(
        distinct_texts.withColumn("doc_id", monotonically_increasing_id())
    )

    members = variants.select("cell", "doc_id", "n_shingles")
    assignments = broadcast_if_small(
        _assign_across_tiles(members, members, "doc_id", tile_shingles)
    )
    block_rows = variants.select("doc_id", "text", "copies").join(assignments, "doc_id")
    totals = (
        _map_blocks(block_rows, similarity, Block.link_counts)
        .groupBy(col("label").alias("doc_id"))
        .agg((F.sum("value") - 1).alias("n_links"))
        .join(variants, "doc_id")
        .select("digest", "n_links")
    )
    counts_per_text = join_lookup(
        doc_texts.select("doc_id", "digest"),
        materialize_as_parquet(totals),
        "digest",
        col("doc_id"),
    )
    counts_per_doc = counts_per_text.groupBy("doc_id").agg(
        F.max("n_links").alias("n_links")
    )
    return groups.join(counts_per_doc, "doc_id", "left").fillna({"n_links": 0})


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep rows whose ``doc_id`` is null or the smallest in its near-duplicate group, preserving all columns."""
    duplicates = materialize_as_parquet(
        find_near_duplicate_groups(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
