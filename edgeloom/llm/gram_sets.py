"""Exact comparisons between the word n-gram sets of a bounded batch of texts."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from edgeloom.llm.words import Words

_ITEMS_PER_PRODUCT = 4096


class NgramSets:
    """The distinct lowercased n-grams of each text. Every text must contain at least one word."""

    def __init__(self, texts: pa.Array, n: int):
        self._grams, self._holders = Words.of(pc.utf8_lower(texts)).gram_sets(n)
        self._sizes = np.bincount(self._holders, minlength=len(texts))

    def links(self, threshold: Fraction) -> np.ndarray:
        """Return the adjacency matrix for Jaccard similarity >= ``threshold`` (no self-loops)."""
        intersection = count_intersections(self._grams, self._holders, len(self._sizes))
        union = self._sizes[:, None] + self._sizes - intersection
        adjacency = intersection * threshold.denominator >= union * threshold.numerator
        np.fill_diagonal(adjacency, False)
        return adjacency

    def near_centre(self, in_sample: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Flag texts close enough to the sample's centroid that any two meet ``threshold``.

        The centroid is the set of n-grams found in a majority of the reference sample. Two texts'
        intersection is at least the centroid minus the n-grams each is missing, and their union
        is at most the centroid plus the extra n-grams in each. A text qualifies if it uses at most
        half of the deviation the threshold allows.
        """
        offsets = np.append(find_run_starts(self._grams), len(self._grams))
        in_centroid = (
            2 * np.diff(lengths_to_offsets(in_sample[self._holders])[offsets])
            > in_sample.sum()
        )
        overlap = np.bincount(
            self._holders[in_centroid[offsets_to_segment_ids(offsets)]],
            minlength=len(in_sample),
        )
        centroid_size = in_centroid.sum()
        missing = centroid_size - overlap
        extra = self._sizes - overlap
        return (centroid_size - 2 * missing) * threshold.denominator >= (
            centroid_size + 2 * extra
        ) * threshold.numerator


def count_intersections(
    items: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the items shared by each pair of different texts.

    ``items`` must be sorted, and ``text_indices`` gives the text that each one belongs to.
    """
    doc_freqs = np.diff(find_run_starts(items), append=len(items))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((n_texts, n_texts), np.int64)
    for start in range(0, len(offsets) - 1, _ITEMS_PER_PRODUCT):
        chunk = offsets[start : start + _ITEMS_PER_PRODUCT + 1]
        incidence = np.zeros((len(chunk) - 1, n_texts), np.float32)
        incidence[offsets_to_segment_ids(chunk), text_indices[chunk[0] : chunk[-1]]] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each text with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels
