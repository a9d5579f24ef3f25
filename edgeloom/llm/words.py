"""Tokenise batches of texts into integer arrays and compute their n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from edgeloom.llm.batches import (
    HASH_MULTIPLIER_64,
    distinct,
    lengths_to_offsets,
    get_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class Words(NamedTuple):
    """Dictionary-encoded words: flat ``codes`` into ``vocabulary``, with text offsets in ``bounds``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenise texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = np.diff(get_offsets(tokens)) > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[get_offsets(token_lists)]
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    def gram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram, including duplicates, and the per-text offsets."""
        padded, starts, offsets = self._windows(
            hash_strings(self.vocabulary)[self.codes], n
        )
        hashes = np.zeros(len(padded), np.uint64)
        for shift in range(min(n, len(padded))):
            hashes[: len(padded) - shift] += padded[shift:]
            hashes *= HASH_MULTIPLIER_64
        return hashes[starts], offsets

    def gram_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (n-gram id, text index) pairs as two arrays.

        Ids are not hashes, so they cannot collide: only identical n-grams share an id.
        """
        padded, starts, offsets = self._windows(self.codes + 1, n)
        n_texts = len(offsets) - 1
        digits = [
            (padded[starts + shift], len(self.vocabulary) + 1) for shift in range(n)
        ]
        packed_ids = np.zeros(len(starts), np.int64)
        limit = 1
        for digit, base in [*digits, (offsets_to_segment_ids(offsets), n_texts)]:
            if limit * base > np.iinfo(np.int64).max:
                encoded = pa.array(packed_ids).dictionary_encode()
                packed_ids = encoded.indices.to_numpy().astype(np.int64)
                limit = len(encoded.dictionary)
            packed_ids = packed_ids * base + digit
            limit = limit * base
        return np.divmod(distinct(packed_ids), n_texts)

    def _windows(
        self, values: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad texts of 1 to n - 1 words and find the start of each sliding window of size n."""
        lengths = np.diff(self.bounds)
        padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
        padded = np.insert(values, np.repeat(self.bounds[1:], padding), 0)
        counts = np.maximum(lengths + padding - n + 1, 0)
        return (
            padded,
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts),
            lengths_to_offsets(counts),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
