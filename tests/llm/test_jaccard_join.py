"""Test that the Jaccard join finds the same connected components as a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import re
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flowsieve.llm import jaccard_join
from flowsieve.llm.components import connected_components
from flowsieve.llm.jaccard_blocks import Block, SimilarityParams
from flowsieve.llm.rtree import GROUPS, CountTree
from flowsieve.llm.shingles import shingle_hashes
from flowsieve.session import create_small_dataframe
from tests.builders import values
from tests.faults import simulate_executor_loss
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

STRICT_SIMILARITY = SimilarityParams(words=4, at_least=0.85)


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_clusters(texts, params):
    shingle_sets = [get_shingles(text, params.words) for text in texts]
    component_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= round(100 * params.at_least) * len(
            left | right
        ):
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids, degrees))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return exact duplicates, near-threshold variants, a long chain of edits and distinct texts sharing a passage."""
    rng = Random(7)
    base_text = generate_prose(150)
    passage = generate_prose(90, 1)
    edit_chain = itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_prose(120, 2),
    )
    texts = [
        *[generate_prose(30, 3)] * 60,
        *(apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(120)),
        *edit_chain,
        *(
            f"{passage} {generate_prose(rng.randint(2, 30), seed)}"
            for seed in range(10, 70)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_tree_search_matches_brute_force_jaccard_upper_bound():
    rng = np.random.default_rng(5)
    centroids = rng.poisson(rng.uniform(0.2, 3, (30, 1)), (30, GROUPS))
    points = np.repeat(centroids, 20, axis=0) + (rng.random((600, GROUPS)) < 0.1)
    tree = CountTree(points)
    for point in points[::37]:
        overlap = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            100 * overlap >= 85 * (points.sum(axis=1) + point.sum() - overlap)
        )
        assert sorted(tree.search(point, Fraction(85, 100))) == list(expected)


@pytest.mark.parametrize("width", [1, 4, 5])
def test_hashed_shingle_counts_match_exact_counts(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c",
        "a b c d",
        "A a " * 20,
        "ab c d e a bc d e",
        generate_prose(5_000),
    ]
    assert shingle_hashes(pa.array(texts), width)[1].tolist() == [
        len(get_shingles(text, width)) for text in texts
    ]


def test_near_duplicates_need_about_one_comparison_each(monkeypatch):
    rng = Random(8)
    comparisons = []
    original_links = SimilarityParams.links
    monkeypatch.setattr(
        SimilarityParams,
        "links",
        lambda *args: comparisons.append(1) or original_links(*args),
    )
    texts = [apply_random_edits(generate_prose(300), 1, rng) for _ in range(200)]
    batch = pa.record_batch(
        {
            "label": range(200),
            "text": texts,
            "indexed": [True] * 200,
            "probing": [True] * 200,
        }
    )
    assert Block(batch, STRICT_SIMILARITY).merged_labels().tolist() == [
        list(range(1, 200)),
        [0] * 199,
    ]
    assert len(comparisons) == 199


def test_connected_components_handles_hot_key_in_star_graph(without_broadcasts):
    edges_df = without_broadcasts.range(500).selectExpr("id", "500L AS centre")
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 501), 0
    )


def test_connected_components_handles_long_path_and_star_with_max_id_hub(spark):
    path = Random(9).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((200, leaf) for leaf in range(100, 201)),
        (300, 300),
        (None, 5),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys(range(101, 201), 100)


def test_groups_survive_executor_loss(spark, tangled_texts):
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, enumerate(tangled_texts))
    )
    simulate_executor_loss(spark)
    assert sorted(groups_df.collect()) == [
        row[:3]
        for row in brute_force_jaccard_clusters(tangled_texts, SimilarityParams())
    ]


def test_small_tiles_find_all_similar_pairs(
    without_broadcasts, tangled_texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_FREQUENT_SHINGLES", 0)
    docs_df = documents(without_broadcasts, enumerate(tangled_texts))
    groups_df = jaccard_join.find_near_duplicate_groups(
        docs_df, STRICT_SIMILARITY, tile_shingles=6_000
    )
    link_counts_df = jaccard_join.with_link_counts(
        docs_df, groups_df, STRICT_SIMILARITY, tile_shingles=6_000
    )
    assert sorted(link_counts_df.collect()) == brute_force_jaccard_clusters(
        tangled_texts, STRICT_SIMILARITY
    )


def test_shared_passage_does_not_cause_excessive_replication(spark, monkeypatch):
    def make_text(doc_id, n_unique_words):
        return " ".join(
            [
                *(f"shared{i}" for i in range(100)),
                *(f"own{doc_id}x{i}" for i in range(n_unique_words)),
            ]
        )

    # The first text matches the 20 texts with 10 unique words. Those with 14 fall just below the threshold,
    # both against the first text and against each other.
    texts = [
        make_text(doc_id, n_unique_words)
        for doc_id, n_unique_words in enumerate([7, *[10] * 20, *[14] * 300])
    ]
    assignments = []
    original_fn = jaccard_join._straggler_seats
    monkeypatch.setattr(
        jaccard_join,
        "_straggler_seats",
        lambda *args: assignments.append(original_fn(*args)) or assignments[-1],
    )
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, enumerate(texts)), STRICT_SIMILARITY, tile_shingles=6_000
    )
    assert sorted(groups_df.collect()) == [
        row[:3] for row in brute_force_jaccard_clusters(texts, STRICT_SIMILARITY)
    ]
    assert assignments[0].count() < 3 * len(texts)


def test_counts_exact_duplicate_links_without_pairwise_comparison(spark):
    text, n_copies = generate_prose(40), 50_000
    duplicates_df = spark.range(n_copies).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    variants_df = documents(
        spark,
        [(-1, f"{text} more"), (-1, f"{text} more"), (-2, f"{text} more a b c d e f")],
    )
    docs_df = duplicates_df.union(variants_df.select("doc_id", "text"))
    groups_df = docs_df.selectExpr("doc_id", "44L AS n_shingles", "-2L AS component_id")
    link_counts_df = jaccard_join.with_link_counts(
        docs_df, groups_df, STRICT_SIMILARITY
    )
    assert dict(link_counts_df.groupBy("n_links").count().collect()) == {
        n_copies: n_copies,
        n_copies + 1: 2,
        1: 1,
    }


def test_handles_threshold_boundary_long_texts_and_edge_case_ids(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    long_text = generate_prose(150_000)
    rows = [
        (1, make_text("a", 20)),
        (2, make_text("A", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    rows += [
        (-(2**63), long_text),
        (2**63 - 1, long_text + " more"),
        (None, make_text("a", 20)),
        (5, None),
        (6, None),
    ]
    rows += [(7, "twice"), (7, "twice"), (8, "alone"), (8, "twice")]
    docs_df = documents(spark, rows)
    deduped_df = jaccard_join.drop_near_duplicates(docs_df, STRICT_SIMILARITY)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs_df.columns,
        [None, -(2**63), 1, 3, 4, 5, 6, 7, 7],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_near_duplicate_groups(documents(spark, [])).collect() == []
