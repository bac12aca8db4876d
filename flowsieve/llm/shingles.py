"""Word shingling: exact sets for verifying candidate pairs, and hashes for batch processing.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle
size yields a single shingle containing all of them. A text without words yields no shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowsieve.llm.spans import (
    ASCII_LOWER,
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find_words,
    mix64,
    segment_ids,
    concat_ranges,
    hash_spans,
    to_utf8_buffers,
)


def shingle_set(text: bytes, shingle_size: int) -> frozenset[bytes]:
    """Return the distinct shingles of ``shingle_size`` words in a UTF-8 text."""
    tokens = text.lower().split()
    return frozenset(
        map(
            b" ".join,
            zip(*(tokens[shift:] for shift in range(min(shingle_size, len(tokens))))),
        )
    )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the count per text.

    The high bits decrease with shingle length, so longer shingles, which tend to be rare, sort first.
    """
    data, offsets = to_utf8_buffers(texts)
    words = find_words(data, offsets)
    # Zero-pad each text so shingles cannot cross text boundaries and short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(words.per_text + shingle_size - 1)
    word_positions = concat_ranges(padded_offsets[:-1], words.per_text)
    word_hashes, word_lengths = np.zeros(
        (2, padded_offsets[-1] + shingle_size), np.uint64
    )
    word_hashes[word_positions] = hash_spans(
        ASCII_LOWER.take(data), words.starts, words.ends
    )
    word_lengths[word_positions] = words.ends - words.starts

    combined_hashes, n_bytes = np.zeros((2, padded_offsets[-1]), np.uint64)
    for shift in range(shingle_size):
        combined_hashes = (
            combined_hashes * GOLDEN_RATIO_64
            + word_hashes[shift : shift + len(combined_hashes)]
        )
        n_bytes += word_lengths[shift : shift + len(combined_hashes)]
    hashes = (np.uint64(63) - np.minimum(n_bytes, 63)) << np.uint64(58) | mix64(
        combined_hashes
    ) >> np.uint64(6)

    counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    hashes = sort_within_segments(
        hashes[concat_ranges(padded_offsets[:-1], counts)], counts
    )
    text_idx = segment_ids(counts)
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return hashes[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(texts))


def sort_within_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort ``values`` in place within consecutive segments of the given lengths."""
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    return values
