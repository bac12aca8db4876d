"""Build hashed term-frequency features from words, word shapes and word recurrence distances."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from flowsieve.llm.spans import (
    ASCII_LOWER,
    find_words,
    segment_ids,
    hash_spans,
    to_utf8_buffers,
)

_WORD_TERMS = 512
_SHAPE_TERMS = 256
_RECURRENCE_TERMS = 16
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS

_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[list(_LETTERS)] = ord("a")
_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPES[list(string.digits.encode())] = ord("0")


def _hash_word_shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word's character classes with consecutive repeats collapsed, e.g. ``Hello!!`` becomes ``Aa!``."""
    shapes = _SHAPES.take(data)
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = shapes[1:] != shapes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    collapsed_shapes = shapes[run_starts]
    words = find_words(collapsed_shapes, np.searchsorted(run_starts, offsets))
    return hash_spans(collapsed_shapes, words.starts, words.ends)


def _recurrence_distances(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in its text, or 0 if none is in the window."""
    distances = np.zeros(len(hashes), np.uint64)
    word_keys = hashes + text_idx.astype(np.uint64)
    for distance in range(_RECURRENCE_TERMS - 1, 0, -1):
        distances[distance:][word_keys[distance:] == word_keys[:-distance]] = distance
    return distances


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_TERMS`` features per text: the square root of each term's relative frequency.

    The square root dampens frequent terms and weights the three feature groups equally, regardless of text length.
    """
    data, offsets = to_utf8_buffers(texts)
    words = find_words(data, offsets)
    text_idx = segment_ids(words.per_text)
    hashes = hash_spans(ASCII_LOWER.take(data), words.starts, words.ends)
    feature_groups = (
        (hashes, _WORD_TERMS),
        (_hash_word_shapes(data, offsets), _SHAPE_TERMS),
        (_recurrence_distances(hashes, text_idx), _RECURRENCE_TERMS),
    )
    counts = [
        np.bincount(
            text_idx * n_buckets + (terms % np.uint64(n_buckets)).astype(np.int64),
            minlength=len(texts) * n_buckets,
        )
        for terms, n_buckets in feature_groups
    ]
    frequencies = (
        np.hstack([count.reshape(len(texts), -1) for count in counts])
        / np.maximum(words.per_text, 1)[:, None]
    )
    return np.sqrt(frequencies).astype(np.float32)
