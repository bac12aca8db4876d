"""Fixtures for tokenizers and a Spark session with broadcast joins disabled."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from flowsieve.llm.bpe import BytePairCodec
from flowsieve.llm.queries import BYTE_BPE, vocabulary_path
from flowsieve.operators import joins


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.load(vocabulary_path(BYTE_BPE))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_BPE))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session with broadcast joins disabled, to exercise the shuffle joins used on a large corpus."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_KEY_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
