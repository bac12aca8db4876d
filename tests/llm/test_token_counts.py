"""Tests that chunked token counts match SentencePiece counts on the full text."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from flowsieve.llm import token_counts
from flowsieve.llm.queries import PIECE_BPE, vocabulary_path
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose


def assert_counts_are_exact(spark, rows, **chunk_options):
    path = vocabulary_path(PIECE_BPE)
    encode = SentencePieceProcessor(model_file=path).encode
    actual = token_counts.count_tokens(
        documents(spark, rows), path, **chunk_options
    ).collect()
    assert Counter(actual) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_edge_case_and_very_long_documents(spark):
    assert_counts_are_exact(
        spark, make_edge_case_documents("😀\U0001fae8" * 3_000, generate_prose(100_000))
    )


def test_texts_ending_near_chunk_boundary(spark):
    assert_counts_are_exact(
        spark,
        [(length, generate_prose(40)[:length]) for length in range(150)],
        chunk_chars=32,
        overlap=24,
    )


def test_overlap_grows_until_all_chunk_boundaries_align(spark, monkeypatch):
    def cut_spy(texts, step, overlap):
        overlaps.append(overlap)
        return original_cut(texts, step, overlap)

    overlaps = []
    original_cut = token_counts._cut
    rng = Random(2)
    monkeypatch.setattr(token_counts, "_cut", cut_spy)
    random_texts = [
        "".join(rng.choices([*" =a\n▁", "the", "  ", "\U0001fae8"], k=200))
        for _ in range(40)
    ]
    assert_counts_are_exact(
        spark,
        make_edge_case_documents(*random_texts, "x" + " " * 700, "=" * 500),
        chunk_chars=21,
        overlap=4,
    )
    assert overlaps[:2] == [4, 64]


def test_empty_input_returns_no_rows(spark):
    assert_counts_are_exact(spark, [])


def test_rejects_overlap_longer_than_chunk(spark):
    with pytest.raises(ValueError, match="overlap"):
        assert_counts_are_exact(spark, [], chunk_chars=8, overlap=9)
