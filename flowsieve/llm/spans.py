"""Vectorized operations on texts stored in a single byte array, with words and lines represented as spans."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of words delimited by ASCII whitespace."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(data, offsets)``, where text i is ``data[offsets[i]:offsets[i + 1]]``. Texts must be non-null."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and byte offsets. Zero-copy inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Inverse of ``matrix_to_lists``."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a platform-independent 64-bit hash over all bytes of each span. Spans must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(0, block_counts)
    bytes_left = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts, block_counts) + block_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split texts into word spans on ASCII whitespace (bytes 9 to 13 and 32)."""
    in_word = np.concatenate(
        [[False], (data != 32) & ((data < 9) | (data > 13)), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return WordSpans(starts, ends, np.diff(np.searchsorted(starts, offsets)))
