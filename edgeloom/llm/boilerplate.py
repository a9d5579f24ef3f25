"""Distinguish texts that only share boilerplate from near-duplicate candidates.

Any number of pages built from one template can collide in MinHash buckets without being similar.
They can be identified by their exclusive n-grams, which appear in none of the other pages. Counting
those takes one shuffle of hashes, whereas comparing the pages pairwise would take quadratic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    binary_array,
    get_value_bytes,
    offsets_to_segment_ids,
    find_run_starts,
    split_batches,
)
from edgeloom.llm.words import Words
from edgeloom.plans.settings import shuffle_partitions

_GRAMS_PER_RANGE = 1 << 21
_MULTIPLE_NODES = -1


def count_exclusive_ngrams(texts: DataFrame, n: int, total_ngrams: int) -> DataFrame:
    """Count the n-grams exclusive to each ``node``'s ``text`` as ``n_own``, omitting zero counts.

    Node ids must be non-negative. ``total_ngrams`` is an estimate across all texts, used to
    partition the hashes into ranges. N-grams are deduplicated within each batch before the shuffle.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    range_bits = max(n_partitions, total_ngrams // _GRAMS_PER_RANGE).bit_length()

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = Words.of(pc.utf8_lower(batch["text"])).gram_hashes(n)
            hash_node_pairs = _holders(
                hashes.view(np.int64),
                batch["node"].to_numpy()[offsets_to_segment_ids(offsets)],
            )
            range_ids = hash_node_pairs[:, 0] >> 64 - range_bits
            starts = find_run_starts(range_ids)
            packed = binary_array(
                hash_node_pairs.ravel(), 2 * np.append(starts, len(hash_node_pairs))
            )
            yield pa.record_batch(
                {"range": range_ids[starts], "held": packed.cast(pa.binary())}
            )

    def count_per_node(hash_range: pa.Table) -> pa.Table:
        hash_node_pairs = (
            get_value_bytes(hash_range["held"].combine_chunks())
            .view(np.int64)
            .reshape(-1, 2)
        )
        nodes, counts = np.unique(
            _holders(*hash_node_pairs.T)[:, 1], return_counts=True
        )
        return pa.table({"node": nodes, "n_own": counts}).filter(
            nodes != _MULTIPLE_NODES
        )

    return (
        texts.select("node", "text")
        .mapInArrow(partition_hashes, "range bigint, held binary")
        .groupBy("range")
        .applyInArrow(count_per_node, "node bigint, n_own bigint")
        .groupBy("node")
        .agg(F.expr("sum(n_own) AS n_own"))
    )


def _holders(hashes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the sorted distinct n-gram hashes, each with its only node or ``_MULTIPLE_NODES``."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    min_node, max_node = (
        ufunc.reduceat(nodes[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return np.column_stack(
        [
            hashes[order[starts]],
            np.where(min_node == max_node, min_node, _MULTIPLE_NODES),
        ]
    )
