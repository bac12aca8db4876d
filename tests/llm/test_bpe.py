"""Test that BPE encoding and decoding exactly match the tokenizers library."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm.bpe import (
    SHORT_WORD_BYTES,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from flowsieve.llm.queries import vocabulary_path
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose

FRAGMENTS = st.sampled_from(
    [*"ast' \n\t1é😀!\u00a0\u3000", "re", "ll", "the", "<|endoftext|>", "<|", "=" * 30]
)


def encode_to_lists(codec, texts):
    ids, counts = codec.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.lists(FRAGMENTS).map("".join), min_size=1, max_size=8))
def test_batch_encoding_matches_reference_and_round_trips(codec, tokenizer, texts):
    ids = encode_to_lists(codec, texts)
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))) == texts


def test_encoding_matches_reference_around_short_word_threshold(codec, tokenizer):
    lengths = range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3)
    words = [
        (unit * length)[:length]
        for unit in ("a", "nation", "-", "0", " ")
        for length in lengths
    ]
    assert encode_to_lists(codec, words) == [
        tokenizer.encode(word).ids for word in words
    ]


def test_special_tokens_do_not_match_across_text_boundaries(codec, tokenizer):
    texts = ["<|endof", "text|>", "it'", "s"]
    assert encode_to_lists(codec, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_decoding_random_ids_matches_reference(codec, tokenizer):
    rng = Random(1)
    ids = [
        [rng.choice([rng.randrange(256), rng.randrange(50_400)]) for _ in range(20)]
        for _ in range(200)
    ]
    expected = [
        tokenizer.decode(sequence, skip_special_tokens=False) for sequence in ids
    ]
    assert codec.decode(pa.array([*ids, None, [None]], pa.list_(pa.int32()))) == [
        *expected,
        "",
        "",
    ]


def test_edge_case_and_long_documents_round_trip(spark, codec, tokenizer):
    rows = make_edge_case_documents(
        "ab" * 20_000, generate_prose(200_000), generate_prose(50)
    )
    result = (
        decode_documents(encode_documents(documents(spark, rows), codec), codec)
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["text"]) for row in result
    ) == Counter(
        (doc_id, tuple(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        BytePairCodec.load(vocabulary_path("word_bpe_49k.json"))
