"""Test streaming exact deduplication across restarts, failures and hash collisions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowsieve.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.builders import values
from tests.faults import fail_once
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )


def deliver(deduplicator, rows):
    documents(deduplicator.spark, rows).write.parquet(
        deduplicator.source, mode="append"
    )


def collect_duplicate_groups(deduplicator):
    return Counter(deduplicator.catch_up().groups().drop("locator").collect())


def test_groups_edge_cases_and_heavily_duplicated_text(without_broadcasts, tmp_path):
    long_text = generate_prose(100_000)
    variants = ["a b", "a \t\r\n b", "a\x0bb", " a b", "a\u00a0b", "A b"]
    rows = make_edge_case_documents(
        long_text,
        long_text + "!",
        long_text.replace(" ", "\n"),
        *variants,
        *["flood"] * 200,
    )
    deduplicator = ExactDeduplicator(
        without_broadcasts, tmp_path / "a folder with 100% odd name"
    )
    deliver(deduplicator, rows)
    assert collect_duplicate_groups(deduplicator) == brute_force_duplicate_groups(rows)
    assert list(Path(deduplicator.checkpoint).glob("state/0/*/*.changelog"))


def test_resolves_hash_collisions_by_content_across_restart_and_failure(
    spark, tmp_path, monkeypatch
):
    # A one-byte digest has 256 values, so 400 texts force collisions. The smaller IDs arrive in the second batch.
    first_batch = [(1000 + i, f"text {i % 300}") for i in range(400)]
    second_batch = [(i, f"text  {i}") for i in range(200, 400)]
    deduplicator = ExactDeduplicator(
        spark, tmp_path / "documents", str(tmp_path / "workspace"), digest_bytes=1
    )
    deliver(deduplicator, first_batch)
    assert collect_duplicate_groups(deduplicator) == brute_force_duplicate_groups(
        first_batch
    )
    first_seen_ids = set(values(deduplicator.verdicts.read(), "first_id"))

    deliver(deduplicator, second_batch)
    fail_once(monkeypatch, deduplicator.verdicts, "append")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        deduplicator.catch_up()
    assert collect_duplicate_groups(deduplicator) == brute_force_duplicate_groups(
        first_batch + second_batch
    )
    assert (
        set(values(deduplicator.verdicts.read().filter("doc_id < 300"), "first_id"))
        <= first_seen_ids
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, "x  y"),
            (2, "x y"),
            (2, "x y"),
            (None, "x y"),
            (None, "z"),
            (5, None),
            (6, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text", "locator") == [
        (None, "z", "extra"),
        (2, "x y", "extra"),
        (5, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
