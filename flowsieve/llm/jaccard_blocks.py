"""Task-local part of the Jaccard join, which processes one bounded block of documents at a time.

Each row has a ``label`` and flags for whether it is ``indexed`` in the block's R-tree, ``probing``
it, or both. Rows carry either ``counts`` or ``text``. With text, candidate pairs that pass the
tree's overlap bound are verified against their shingles; with counts only, they are accepted unverified.
"""

from __future__ import annotations

import functools
import zlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from flowsieve.llm.rtree import GROUPS, CountTree
from flowsieve.llm.shingles import shingle_set


@dataclass(frozen=True)
class SimilarityParams:
    """Match criteria: the shingle size (``words``) and the minimum Jaccard similarity (``at_least``)."""

    words: int = 5
    at_least: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.at_least <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 1."
            )

    @functools.cached_property
    def threshold(self) -> Fraction:
        """The minimum similarity as an exact fraction, so pairs exactly at the threshold match."""
        return Fraction(self.at_least).limit_denominator(10**6)

    def links(self, left: frozenset[bytes], right: frozenset[bytes]) -> bool:
        overlap = len(left) if left is right else len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap > 0
            and overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize a count vector using the smallest integer type that fits its values."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


class Block:
    """A block of documents with an R-tree over its indexed rows."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityParams) -> None:
        self.rows = rows
        self.similarity = similarity
        self.sets = None
        if "text" in rows.schema.names:
            extract_features = functools.cache(self._describe)
            self.sets, vectors = zip(
                *map(extract_features, rows["text"].cast(pa.large_binary()).to_pylist())
            )
        else:
            vectors = [
                np.frombuffer(packed, f"u{len(packed) // GROUPS}")
                for packed in rows["counts"].to_pylist()
            ]
        self.points = np.array(vectors, np.int32)
        self.labels = rows["label"].to_numpy()
        self.indexed, self.probing = (
            np.flatnonzero(rows[flag].to_pylist()) for flag in ("indexed", "probing")
        )
        self.tree = CountTree(self.points[self.indexed])

    def _describe(self, text: bytes) -> tuple[frozenset[bytes], np.ndarray]:
        shingles = shingle_set(text, self.similarity.words)
        return shingles, np.bincount(
            np.fromiter(map(zlib.crc32, shingles), np.int64) % GROUPS, minlength=GROUPS
        )

    def _candidates(self, probe: int) -> np.ndarray:
        return self.indexed[
            self.tree.search(self.points[probe], self.similarity.threshold)
        ]

    def _links(self, probe: int, candidate: int) -> bool:
        return self.sets is None or self.similarity.links(
            self.sets[probe], self.sets[candidate]
        )

    def merged_labels(self) -> np.ndarray:
        """Return (label, smallest label in its connected component) pairs where the two differ.

        Already connected pairs skip verification, so n near-duplicates need about n comparisons.
        """
        labels = self.labels.copy()
        for probe in self.probing:
            if (labels == labels[0]).all():
                break
            candidates = self._candidates(probe)
            for candidate in candidates[labels[candidates] != labels[probe]].tolist():
                if labels[candidate] != labels[probe] and self._links(probe, candidate):
                    min_label, max_label = sorted(labels[[probe, candidate]])
                    labels[labels == max_label] = min_label
        return np.stack([self.labels, labels])[:, self.labels != labels]

    def link_counts(self) -> np.ndarray:
        """Return each probe row's label and the total ``copies`` of its indexed matches, including self-matches."""
        copies = self.rows["copies"].to_pylist()
        counts = [
            sum(
                copies[candidate]
                for candidate in self._candidates(probe).tolist()
                if self._links(probe, candidate)
            )
            for probe in self.probing
        ]
        return np.array([self.labels[self.probing], counts], np.int64)
