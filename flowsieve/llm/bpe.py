"""Byte-level BPE encoding and decoding with contiguous rank arrays.

A short word is stored as an array of tokens and a parallel array of merge ranks for adjacent pairs.
Each step merges the lowest-ranked pair and recomputes the two adjacent ranks. The steps are
vectorized over a batch's distinct words, with one matrix row per word. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.batches import Columns, map_batches, split_text_batches
from flowsieve.llm.columns import whole_text
from flowsieve.llm.spans import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    to_utf8_buffers,
)
from flowsieve.llm.word_splitter import find_word_starts

# Scanning is quadratic in word length, so longer words use a heap to apply the same merges.
SHORT_WORD_BYTES = 48

_NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


def _build_char_to_byte_map() -> dict[str, int]:
    shifted = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(shifted)
    }


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_options = (
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "The tokenizer must be plain byte-level BPE, without a normalizer or word markers."
        )


@dataclass(frozen=True)
class BytePairCodec:
    """An array-backed BPE vocabulary whose size is independent of the corpus."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    """The two token ids of each merge, packed into one integer. A merge's position is its rank."""
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> BytePairCodec:
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        spec = json.loads(Path(path).read_bytes())
        char_to_byte = _build_char_to_byte_map()
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in special_ids.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            np.array(
                [
                    vocab[character]
                    for character in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            special_ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, offsets = to_utf8_buffers(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        span_starts, span_ends = self._special_spans(data, offsets)
        starts = find_word_starts(
            data, np.concatenate([offsets, span_starts, span_ends])
        )
        if len(span_starts):
            starts = np.setdiff1d(
                starts,
                concat_ranges(span_starts + 1, span_ends - span_starts - 1),
                assume_unique=True,
            )
        words = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return tokens.flatten().to_numpy(), np.diff(
            tokens.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.token_bytes))
        )
        data, token_offsets = to_utf8_buffers(
            self.token_bytes.take(valid_ids).fill_null(b"")
        )
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].tolist()
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ]

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        content, spans = data.tobytes(), []
        if found_tokens := [token for token in self.special_ids if token in content]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(found_tokens, key=len, reverse=True)))
            )
            spans = [
                match.span()
                for bounds in zip(offsets, offsets[1:])
                for match in pattern.finditer(content, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, _NO_MERGE, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. They overwrite its byte ids, as a word never has more tokens than bytes."""
        data, offsets = to_utf8_buffers(words)
        ids = self.byte_ids.take(data)
        starts = offsets[:-1]
        counts = np.diff(offsets)
        for content, special_id in self.special_ids.items():
            if (word_index := words.index(content).as_py()) >= 0:
                ids[starts[word_index]], counts[word_index] = special_id, 1
        long_word_indices = np.flatnonzero(counts > SHORT_WORD_BYTES)
        for word_indices, tokens in self._merge_short_words(ids, starts, counts.copy()):
            (
                ids[starts[word_indices, None] + np.arange(tokens.shape[1])],
                counts[word_indices],
            ) = (tokens, tokens.shape[1])
        for word_index in long_word_indices:
            merged = self._merge_long_word(
                ids[offsets[word_index] : offsets[word_index + 1]]
            )
            (
                ids[starts[word_index] : starts[word_index] + len(merged)],
                counts[word_index],
            ) = merged, len(merged)
        return to_list_array(ids[concat_ranges(starts, counts)], counts)

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices with their final tokens, grouped by token count.

        Each step removes one column from the matrix, so words one byte shorter can then be appended.
        ``ranks[w, i]`` is the rank of merging token i of word w with the next token.
        """
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
        word_indices = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = ids[starts[new_indices, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            tokens = tokens[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            word_indices = word_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(len(merge_pos))
            tokens[rows, merge_pos], ranks[rows, merge_pos] = (
                self.merged_ids[min_ranks[can_merge]],
                _NO_MERGE,
            )
            for boundary in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                col = boundary[row]
                ranks[row, col] = self._ranks(tokens[row, col], tokens[row, col + 1])
        yield word_indices, tokens

    def _merge_long_word(self, ids: np.ndarray) -> list[int]:
        tokens: list[int | None] = ids.tolist()
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self.merged_ids[rank]),
                None,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                ranks[left] = _NO_MERGE
                if (
                    next_pos[left] < len(tokens)
                    and (pair := tokens[left] << 32 | tokens[next_pos[left]])
                    in self.pairs
                ):
                    ranks[left] = self.pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and ``ids`` for every row, including duplicates.

    No special tokens are added, but any that appear literally in the text map to their own ids. Null or
    empty text yields no ids, and a null ``doc_id`` stays null. On rank ties, the leftmost pair merges first.
    Texts and words are never truncated. Other columns are ignored; empty input gives empty output.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield batch["doc_id"], to_list_array(
                *broadcast_codec.value.encode(batch["text"])
            )

    return map_batches(
        docs_df.select("doc_id", whole_text().alias("text")),
        encode,
        "doc_id bigint, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens. Null ids give empty text."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], batch["ids"], broadcast_codec.value.decode(
                batch["ids"]
            )

    ids_df = encoded_df.select("doc_id", F.col("ids").cast("array<int>"))
    return map_batches(ids_df, decode, "doc_id bigint, ids array<int>, text string")
