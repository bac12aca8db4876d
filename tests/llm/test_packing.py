"""Test that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from flowsieve.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_to_sequences,
)
from flowsieve.llm.packing_plan import (
    fit_repeats,
    enumerate_exact_fit_patterns,
    plan_patterns,
)
from tests.builders import values
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

CAPACITY = 64


def build_length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def test_enumerates_all_exact_fit_patterns_of_up_to_three_lengths():
    lengths = [1, 2, 3, 5, 6, 7, 11, 12]
    expected = {
        pattern
        for pattern in itertools.combinations_with_replacement([0, *lengths], 3)
        if sum(pattern) == 12
    }
    assert sorted(
        tuple(sorted(pattern))
        for pattern in enumerate_exact_fit_patterns(
            build_length_histogram(lengths, 12)
        ).T
    ) == sorted(expected)


def test_least_squares_finds_patterns_missed_by_best_fit():
    # Best-fit decreasing would pair up the length-40 pieces and need 1,167 sequences.
    histogram = build_length_histogram([40] * 1000 + [30] * 2000, 100)
    assert fit_repeats(
        enumerate_exact_fit_patterns(histogram), histogram
    ) == pytest.approx([1000])
    assert plan_patterns(histogram) == [(((40, 1), (30, 2)), 1000)]


@pytest.mark.parametrize(
    ("median", "pieces"), [(20, 50_000), (600, 300), (600, 50_000)]
)
def test_plan_packs_all_pieces_with_near_optimal_sequence_count(median, pieces):
    lengths = (
        np.random.default_rng(3).lognormal(math.log(median), 1, pieces).astype(int)
        % 2048
        + 1
    )
    plan = plan_patterns(build_length_histogram(lengths, 2048))
    packed_counts = Counter()
    for pattern, n_sequences in plan:
        assert sum(length * count for length, count in pattern) <= 2048
        for length, count in pattern:
            packed_counts[length] += count * n_sequences
    assert packed_counts == Counter(lengths.tolist())
    assert (
        sum(n_sequences for _, n_sequences in plan) <= 1.001 * lengths.sum() / 2048 + 2
    )


def test_plan_size_is_bounded_for_billions_of_pieces():
    histogram = np.append(0, np.random.default_rng(4).integers(10**6, 10**8, 2048))
    assert len(plan_patterns(histogram)) < 10 * 2048


def test_sequences_preserve_all_pieces_of_edge_case_documents(spark, codec, tokenizer):
    boundary_texts = [
        "x" + " x" * (n_tokens - 1)
        for n_tokens in (CAPACITY - 1, CAPACITY, 2 * CAPACITY - 1)
    ]
    rows = make_edge_case_documents(
        *boundary_texts, generate_prose(20_000), generate_prose(10)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 0]
        boundaries = [0, *range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)]
        expected.update(
            (doc_id, piece, start, tuple(ids[start:end]))
            for piece, (start, end) in enumerate(itertools.pairwise(boundaries))
        )

    assigned_df = assign_to_sequences(
        split_into_pieces(documents(spark, rows), codec, CAPACITY), CAPACITY
    )
    sequence_rows = assemble_sequences(assigned_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == CAPACITY
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in assigned_df.collect()
    )


def test_assignments_are_independent_of_partitioning_with_skewed_lengths(spark):
    pieces_df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 60 + 1) AS length", "0 AS offset"
    )
    few_partitions_df, many_partitions_df = (
        assign_to_sequences(
            with_conflicting_columns(pieces_df).repartition(n_partitions), CAPACITY
        )
        for n_partitions in (2, 7)
    )
    assignments = values(few_partitions_df, "id", "sequence_id", "offset")
    assert values(many_partitions_df, "id", "sequence_id", "offset") == assignments
    assert len({assignment[1:] for assignment in assignments}) == 900


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        assign_to_sequences(split_into_pieces(documents(spark, []), codec)).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_to_sequences(
            spark.sql("SELECT explode(array(0, 1, 65, NULL)) AS length"), CAPACITY
        )
