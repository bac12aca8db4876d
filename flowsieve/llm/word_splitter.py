"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into words.

A word is a contraction such as ``'ll``, a run of letters, of digits or of other symbols with an
optional leading space, or a run of whitespace excluding the last character before the next word.
BPE merges never cross word boundaries.
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}

_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the tokenizer library, to match its Unicode version. Results are cached."""
    char_classes = _char_class_cache.take(code_points)
    if char_classes.all():
        return char_classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
        matches = (
            cls
            for cls, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + chr(code))) == 1
        )
        _char_class_cache[code] = next(matches, _SPACE)
    return _char_class_cache.take(code_points)


def find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word starts in UTF-8 data. No word crosses ``boundaries``, which must include 0."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    char_classes = _classify_code_points(code_points)
    size = len(code_points)
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, boundaries)] = True

    is_word_start = is_boundary.copy()
    is_word_start[1:size] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:size]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start[:size] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < size]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return byte_offsets[is_word_start[:size]]
