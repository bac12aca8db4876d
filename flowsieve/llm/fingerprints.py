"""Document fingerprinting using locally consistent parsing.

Deterministic coin tossing splits a text into phrases of two or three symbols, using only a few
neighbouring symbols to choose each boundary. Each phrase is hashed, and the hashes are parsed
recursively until a single root hash remains. Identical substrings therefore produce identical
interior hashes at every level, regardless of position. A fingerprint consists of the root hash and
a bottom-k sketch of the hashes of the longer phrases.

Because boundaries are local, parsing a long text in windows gives the same result as parsing it whole.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    col,
    inline_outer,
    sort_array,
    split,
)

from flowsieve.llm.batches import SLICE_BYTES, make_non_inlined_udf, apply_in_slices
from flowsieve.llm.columns import whole_text
from flowsieve.llm.spans import (
    GOLDEN_RATIO_64,
    mix64,
    segment_ids,
    concat_ranges,
    to_utf8_buffers,
)
from flowsieve.schemas import to_ddl

SKETCH_SIZE = 128
# Shorter phrases occur too often in unrelated texts of the same language.
MIN_PHRASE_BYTES = 12

# Four rounds reduce 64-bit hashes to six colours: 128, 14, 8, 6.
_COIN_TOSS_ROUNDS = 4
# Maps a bitmask of used colours to the smallest unused colour (0, 1 or 2).
_FREE_COLOUR = np.array([0, 1, 0, 2, 0, 1, 0], np.uint8)
# A phrase boundary depends on fewer than this many symbols on either side.
_CONTEXT_SYMBOLS = 12


class ParseLevel(NamedTuple):
    """The ordered phrases of a batch of texts at one parse level. ``names`` holds the phrase hashes."""

    names: np.ndarray
    text: np.ndarray
    n_bytes: np.ndarray

    def opens_text(self) -> np.ndarray:
        return np.concatenate([[True], self.text[1:] != self.text[:-1]])

    def joined(self, hashes: np.ndarray, starts: np.ndarray) -> ParseLevel:
        return ParseLevel(
            hashes, self.text[starts], np.add.reduceat(self.n_bytes, starts)
        )

    def only(self, selection: slice | np.ndarray) -> ParseLevel:
        return ParseLevel(*(column[selection] for column in self))


def _build_byte_level(data: np.ndarray, lengths: np.ndarray) -> ParseLevel:
    return ParseLevel(
        data.astype(np.uint64),
        segment_ids(lengths).astype(np.int32),
        np.ones(len(data), np.int64),
    )


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal symbols into one, since coin tossing requires adjacent symbols to differ."""
    is_run_start = level.opens_text()
    is_run_start[1:] |= level.names[1:] != level.names[:-1]
    starts = np.flatnonzero(is_run_start)
    repeats = np.diff(starts, append=len(is_run_start)).astype(np.uint64) - np.uint64(1)
    return level.joined(level.names[starts] + repeats * GOLDEN_RATIO_64, starts)


def _compute_three_colouring(hashes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Assign each symbol colour 0, 1 or 2 so that adjacent colours differ, using only local context."""
    colours = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        difference = colours ^ np.roll(colours, 1)
        difference[text_starts] = 1
        lowest_bit = difference & -difference
        colours = 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
    for extra_colour in (5, 4, 3):
        bits = (np.uint8(1) << colours) & 7
        left, right = np.roll(bits, 1), np.roll(bits, -1)
        left[text_starts] = right[text_starts - 1] = 0
        indices = np.flatnonzero(colours == extra_colour)
        colours[indices] = _FREE_COLOUR[left[indices] | right[indices]]
    return colours


def _find_phrase_starts(level: ParseLevel) -> np.ndarray:
    """Return the phrase start indices: the start of each text and local maxima of the colouring."""
    is_text_start = level.opens_text()
    colours = _compute_three_colouring(level.names, np.flatnonzero(is_text_start))
    is_peak = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    return np.flatnonzero(
        is_text_start
        | (is_peak & ~np.roll(is_text_start, 1) & ~np.roll(is_text_start, -1))
    )


def _hash_phrases(level: ParseLevel, starts: np.ndarray) -> ParseLevel:
    """Hash each phrase from its symbols and their positions within it."""
    positions = concat_ranges(1, np.diff(starts, append=len(level.names))).astype(
        np.uint64
    )
    return level.joined(
        np.add.reduceat(mix64(level.names ^ (positions << np.uint64(56))), starts),
        starts,
    )


class _StreamingLevel:
    """Incremental parser for one level of a windowed text. Buffers phrases that later symbols could change."""

    def __init__(self) -> None:
        self.n_phrases = 0
        self._held: ParseLevel | None = None
        self._settled = 0
        self._last_symbol = None

    def extend(self, symbols: ParseLevel, is_last: bool) -> ParseLevel:
        """Consume the next symbols and return the newly finalized phrases."""
        runs = self._after_held(symbols)
        offset = self._settled
        starts = _find_phrase_starts(runs)
        length = len(runs.names)
        end = (
            length
            if is_last
            else int(starts[starts < length - _CONTEXT_SYMBOLS].max(initial=offset))
        )
        starts = starts[(starts >= offset) & (starts < end)]
        self._settled = min(end, _CONTEXT_SYMBOLS)
        self._held, self._last_symbol = (
            runs.only(np.arange(end - self._settled, length)),
            symbols.names[-1],
        )
        self.n_phrases += len(starts)
        return _hash_phrases(runs.only(slice(offset, end)), starts - offset)

    def _after_held(self, symbols: ParseLevel) -> ParseLevel:
        runs = _collapse_runs(symbols)
        buffered = self._held
        if buffered is None:
            return runs
        if symbols.names[0] == self._last_symbol:
            # Merge the run that spans the window boundary.
            runs.names[:1] += buffered.names[-1:] - symbols.names[:1] + GOLDEN_RATIO_64
            runs.n_bytes[0] += buffered.n_bytes[-1]
            buffered = buffered.only(slice(-1))
        return ParseLevel(*map(np.concatenate, zip(buffered, runs)))


def _parse_in_windows(data: np.ndarray, window_bytes: int) -> Iterator[ParseLevel]:
    levels: dict[int, _StreamingLevel] = defaultdict(_StreamingLevel)
    for start in range(0, len(data), window_bytes):
        window = data[start : start + window_bytes]
        is_last = start + window_bytes >= len(data)
        symbols = _build_byte_level(window, np.array([len(window)]))
        for depth in itertools.count():
            symbols = levels[depth].extend(symbols, is_last)
            yield symbols
            if not len(symbols.names) or (is_last and levels[depth].n_phrases == 1):
                break


def parse(texts: pa.Array, window_bytes: int = SLICE_BYTES) -> Iterator[ParseLevel]:
    """Yield the parse levels above the byte level. Each text is included until it is reduced to one phrase.

    For a single text longer than ``window_bytes``, levels are yielded in chunks, with the root last.
    """
    data, offsets = to_utf8_buffers(texts)
    if len(texts) == 1 and len(data) > window_bytes:
        yield from _parse_in_windows(data, window_bytes)
        return
    level = _build_byte_level(data, np.diff(offsets))
    while len(level.names):
        level = _collapse_runs(level)
        level = _hash_phrases(level, _find_phrase_starts(level))
        yield level
        is_text_start = level.opens_text()
        if (is_root := is_text_start & np.roll(is_text_start, -1)).any():
            level = level.only(~is_root)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """Return space-separated hex per text: a 16-digit root hash, then up to ``SKETCH_SIZE`` 8-digit signatures."""
    roots = np.zeros(len(texts), np.uint64)
    packed_hashes = []
    for level in parse(texts):
        roots[level.text] = level.names
        long_indices = np.flatnonzero(level.n_bytes >= MIN_PHRASE_BYTES)
        packed_hashes.append(
            _pack_text_and_hash(level.text[long_indices], level.names[long_indices])
        )
    text_ids = np.arange(len(texts))
    signatures = np.sort(
        np.concatenate([*packed_hashes, _pack_text_and_hash(text_ids, roots)])
    )
    signatures = signatures[np.concatenate([[True], signatures[1:] != signatures[:-1]])]
    offsets = np.searchsorted(
        signatures >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64)
    ).tolist()
    hashes = signatures.astype(">u4")
    return [
        f"{root:016x} {hashes[start:end][:SKETCH_SIZE].tobytes().hex(' ', 4)}"
        for root, start, end in zip(roots.tolist(), offsets, offsets[1:])
    ]


def _pack_text_and_hash(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_ids.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add fingerprint columns without a shuffle.

    ``columns`` maps output columns to input columns and defaults to ``{"fingerprint": "text"}``.
    A fingerprint depends only on the full text, so identical texts have identical fingerprints. Null
    text is treated as empty. Existing columns with an output name are replaced; all others are
    unchanged, including nulls. Duplicate rows are preserved, and empty input gives empty output.
    """
    columns = dict(columns or {"fingerprint": "text"})

    def fingerprint_batch(*texts: pa.Array) -> pa.Array:
        # Deduplicate across all input columns so each distinct text is parsed once per batch.
        encoded = pa.concat_arrays(texts).dictionary_encode()
        results = apply_in_slices(fingerprint_texts, encoded.dictionary, pa.string())
        n_rows = len(texts[0])
        fields = [
            results.take(encoded.indices.slice(i * n_rows, n_rows))
            for i in range(len(texts))
        ]
        return pa.StructArray.from_arrays(fields, list(columns))

    udf = make_non_inlined_udf(
        docs.sparkSession, fingerprint_batch, to_ddl(dict.fromkeys(columns, "string"))
    )
    other_columns = (col(f"`{name}`") for name in docs.columns if name not in columns)
    fingerprinted = docs.select(
        *other_columns, inline_outer(array(udf(*map(whole_text, columns.values()))))
    )
    return fingerprinted.select(
        *(f"`{name}`" for name in dict.fromkeys([*docs.columns, *columns]))
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints (0 to 1; 1 if identical)."""
    left_sketch, right_sketch = (
        F.slice(split(column, " "), 2, SKETCH_SIZE) for column in (left, right)
    )
    # Both sketches are complete up to the union's k-th smallest signature, so this sample is unbiased.
    sample = F.slice(sort_array(array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE)
    intersection = array_intersect(sample, array_intersect(left_sketch, right_sketch))
    return array_size(intersection) / array_size(sample)
