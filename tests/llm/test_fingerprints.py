"""Test that parsing is locally consistent and that estimated similarity reflects text overlap."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm.fingerprints import (
    fingerprint_texts,
    estimate_similarity,
    parse,
    with_fingerprints,
)
from flowsieve.session import create_small_dataframe
from tests.builders import values
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose


def get_fingerprints_by_level(text):
    return [level.names.tolist() for level in parse(pa.array([text]))]


def test_each_level_covers_text_and_reduces_phrase_count_by_2x_to_4x():
    text = generate_prose(3_000)
    levels = list(parse(pa.array([text])))
    assert {int(level.n_bytes.sum()) for level in levels} == {len(text.encode())}
    sizes = np.array([len(level.names) for level in levels])
    assert sizes[-1] == 1
    assert all(2 <= ratio <= 4 for ratio in (sizes[:-1] / sizes[1:])[sizes[1:] > 20])


@pytest.mark.parametrize("offset", [1, 2, 3, 50, 1001])
def test_interior_phrases_are_shift_invariant(offset):
    passage, margin = generate_prose(2_000), 8
    embedded_levels = get_fingerprints_by_level(
        generate_prose(300, seed=1)[:offset]
        + passage
        + generate_prose(100, seed=offset)
    )
    for standalone_level, embedded_level in zip(
        get_fingerprints_by_level(passage), embedded_levels
    ):
        interior = standalone_level[margin:-margin]
        assert any(
            embedded_level[i : i + len(interior)] == interior
            for i in range(len(embedded_level))
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\x00é", max_size=40), min_size=1, max_size=6))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batch_fingerprints = fingerprint_texts(pa.array(texts))
    assert batch_fingerprints == [
        fingerprint_texts(pa.array([text]))[0] for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


@settings(deadline=None, database=None, derandomize=True, max_examples=25)
@given(
    st.lists(st.tuples(st.text("abc", min_size=1), st.integers(1, 60)), max_size=12),
    st.integers(1, 300),
)
def test_windowed_parsing_preserves_phrases_and_root(runs, window_bytes):
    def get_phrases_and_root(levels):
        phrases = [
            phrase
            for level in levels
            for phrase in zip(level.names.tolist(), level.n_bytes.tolist())
        ]
        return sorted(phrases), phrases[-1]

    text = pa.array(
        [
            generate_prose(20)
            + "".join(
                unit * count + generate_prose(count % 7, count) for unit, count in runs
            )
        ]
    )
    assert get_phrases_and_root(parse(text, window_bytes)) == get_phrases_and_root(
        parse(text)
    )


def test_windowing_bounds_peak_memory_for_long_text():
    def measure_peak_bytes(n_copies):
        texts = pa.array([generate_prose(2_000) * n_copies])
        tracemalloc.start()
        try:
            fingerprint_texts(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1_000) < 1.5 * measure_peak_bytes(200)


def test_similarity_reflects_text_overlap(spark):
    first, second, third, unrelated = (generate_prose(1_500, seed) for seed in range(4))
    full_text = first + second + third
    pairs = {
        "equal": (full_text, full_text),
        "moved": (full_text, third + first + second),
        "third replaced": (full_text, first + second + unrelated),
        "unrelated": (full_text, unrelated),
        "both empty": (None, ""),
        "one empty": (full_text, ""),
    }
    pairs_df = create_small_dataframe(
        spark,
        [(name, *pair) for name, pair in pairs.items()],
        dict.fromkeys("nab", "string"),
    )
    similarities = dict(
        with_fingerprints(pairs_df, {"x": "a", "y": "b"})
        .select("n", estimate_similarity("x", "y"))
        .collect()
    )
    assert similarities["equal"] == similarities["both empty"] == 1
    assert similarities["moved"] > 0.9
    assert similarities["third replaced"] == pytest.approx(0.5, abs=0.12)
    assert max(similarities["unrelated"], similarities["one empty"]) < 0.03


def test_preserves_columns_and_fingerprints_full_text_for_edge_cases(spark):
    long_text = generate_prose(200_000)
    rows = make_edge_case_documents(
        "z" * 100_000, long_text + "!", long_text + "?", "short"
    )
    docs_df = documents(spark, rows)
    result_df = with_fingerprints(docs_df)
    assert result_df.columns == docs_df.columns
    fingerprints = values(result_df, "fingerprint")
    assert len(fingerprints) == len(rows)
    assert len(set(fingerprints)) == len({text or "" for _, text in rows})


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
