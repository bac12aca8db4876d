"""Test that the Bloom filters catch every duplicate line and that false positives do not affect results."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from flowsieve.llm import bloom
from flowsieve.llm.line_dedup import (
    drop_duplicate_lines,
    find_duplicate_line_candidates,
)
from flowsieve.llm.spans import mix64
from tests.builders import values
from tests.llm.corpora import documents, make_edge_case_documents


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line, result = defaultdict(set), Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or min(docs_by_line[normalize(line)])[1] == doc_id
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def make_numbered_lines(start, count):
    return "\n".join(f"line number {i}" for i in range(start, start + count))


def test_bloom_filter_detects_duplicates_within_and_across_batches():
    hashes = mix64(np.arange(5_000, dtype=np.uint64))
    seen_once, seen_twice = np.zeros(
        (2, bloom.filter_word_count(12 * len(hashes))), np.uint64
    )
    bloom.add(seen_once, seen_twice, np.concatenate([hashes, hashes[:50]]))
    bloom.add(seen_once, seen_twice, hashes[50:100])
    is_candidate = bloom.may_contain(seen_twice, hashes)
    assert is_candidate[:100].all()
    assert is_candidate[100:].mean() < 0.03


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    rows = [(i, make_numbered_lines(1000 * i, 1001)) for i in range(9)]
    candidates = values(find_duplicate_line_candidates(documents(spark, rows)), "key")
    assert all(candidates.count(f"line number {1000 * i}") == 2 for i in range(1, 9))
    assert len(candidates) < 200


def test_partitioned_filters_keep_false_positives_low_under_tight_memory_limit(spark):
    rows = [(i, make_numbered_lines(1000 * i, 1001)) for i in range(60)]
    candidate_counts = Counter(
        values(
            find_duplicate_line_candidates(documents(spark, rows), max_filter_bytes=1),
            "key",
        )
    )
    assert all(candidate_counts[f"line number {1000 * i}"] == 2 for i in range(1, 60))
    assert candidate_counts.total() < 0.02 * 60_000


def test_handles_edge_case_rows_and_key_normalization(spark):
    rows = make_edge_case_documents(
        "All rights reserved\nall rights reserved\nninechars\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀",
        "\t ALL RIGHTS RESERVED\r\n\nninechars\néééééééééé\n😀😀😀😀😀😀😀😀😀\nten  chars\n",
        "ten  chars\nall rights reserved",
        "\u00a0all rights reserved\nA TEXT WITHOUT AN ID",
        "only in this document\nonly in this document",
    )
    assert Counter(
        drop_duplicate_lines(documents(spark, rows)).collect()
    ) == brute_force_line_dedup(rows)


@pytest.mark.parametrize(
    "max_filter_bytes", [1 << 16, 1], ids=["overloaded", "in parts"]
)
def test_small_filters_handle_hot_key_and_long_text(
    without_broadcasts, max_filter_bytes
):
    rows = [(i, f"a line that all share\nown line {i:05d}") for i in range(300)]
    rows += [
        (-1, make_numbered_lines(0, 60_000)),
        (500, make_numbered_lines(30_000, 60_000)),
    ]
    rows += make_edge_case_documents("A line that all share", "A TEXT WITHOUT AN ID")
    result_df = drop_duplicate_lines(
        documents(without_broadcasts, rows), max_filter_bytes=max_filter_bytes
    )
    assert Counter(result_df.collect()) == brute_force_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
