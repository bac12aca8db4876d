"""Tests for the built-in corpus queries against the sample tables."""

from __future__ import annotations

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flowsieve.llm import queries
from flowsieve.llm.url_filter import BLOCKLIST_WORDS
from tests.builders import values
from tests.comparison import assert_matches_sql


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_duplicates", "repeated_lines", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    assert_matches_sql(query(spark, medium_dir), medium_dir, statement)


def test_holdout_predictions_match_labels(spark, medium_dir):
    scored_rows = queries.quality_scores(spark, medium_dir).collect()
    labels = dict(
        queries.read_table(spark, medium_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_token_counts(spark, small_dir, texts):
    encode = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_BPE)
    ).encode
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, small_dir).collect()) == sorted(expected)


def test_bpe_round_trip(spark, small_dir, texts, tokenizer):
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in encoded.items()
    ]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )


def test_packed_pieces(spark, small_dir, texts, tokenizer):
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert (
        len({row.sequence_id for row in pieces}) <= math.ceil(total_tokens / 2048) + 1
    )


def test_main_texts_extracts_article_content(spark, medium_dir):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = values(
        queries.read_table(spark, medium_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (
            page_id,
            url,
            extract_article_text(page_html),
            len(extract_article_text(page_html)),
        )
        for page_id, url, page_html in pages
    ]
    assert sorted(queries.main_texts(spark, medium_dir).collect()) == expected


def test_urls_without_matching_rule_are_blocked_if_host_has_blocklist_word(
    spark, medium_dir
):
    verdicts = queries.url_verdicts(spark, medium_dir).collect()
    assert len(verdicts) == queries.read_table(spark, medium_dir, "pages").count()
    for row in verdicts:
        has_blocklist_word = not set(re.findall("[a-z]+", row.host)).isdisjoint(
            BLOCKLIST_WORDS
        )
        assert row.rule or (row.verdict == "block") == has_blocklist_word
