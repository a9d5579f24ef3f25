"""Bloom filters that reduce shuffle volume when there are too many join keys to broadcast.

The keys are stored in a split block Bloom filter: a table of blocks, capped at the broadcast limit,
in which each key sets one bit in every word of its block. More keys only pass more false positives
to the exact join downstream, so the filter affects shuffle volume but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.settings import BROADCAST_MAX_ROWS
from edgeloom.plans.snapshots import Snapshot

_WORDS_PER_BLOCK = 4
# This load gives a false positive rate of about 3%.
_KEYS_PER_BLOCK = 32
_BIT_INDEX_BITS = 6


class BloomSplit(NamedTuple):
    possible: DataFrame
    absent: DataFrame


def should_use_bloom_filter(keys: Snapshot) -> bool:
    """Return whether broadcasting is enabled but ``keys`` exceeds the broadcast row limit."""
    return 0 < BROADCAST_MAX_ROWS.get(keys.spark) < keys.rows


def bloom_split_for_join(
    df: DataFrame, keys: Snapshot, *probes: Sequence[str]
) -> BloomSplit:
    """Apply ``bloom_split``, unless ``keys`` can be broadcast or broadcasting is disabled."""
    return (
        bloom_split(df, keys, *probes)
        if should_use_bloom_filter(keys)
        else BloomSplit(df, df.limit(0))
    )


def bloom_split(df: DataFrame, keys: Snapshot, *probes: Sequence[str]) -> BloomSplit:
    """Split a materialized ``df`` into rows that may match ``keys`` and rows that cannot.

    Each probe lists columns of ``df`` in the column order of ``keys``, defaulting to the same
    names. Rows with equal values in all probed columns go to the same output.
    """
    probes = probes or [keys.frame.columns]
    target_blocks = math.ceil(keys.rows / _KEYS_PER_BLOCK)
    n_blocks = max(1, min(target_blocks, BROADCAST_MAX_ROWS.get(keys.spark)))
    # Cast the keys to the probe types, since equal numbers of different types hash differently.
    types = (df.schema[name].dataType for name in probes[0])
    cast_keys = keys.frame.select(
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in zip(keys.frame.columns, types)
        )
    )
    block, bits = _bloom_position_sql(cast_keys.columns, n_blocks)
    blocks = cast_keys.groupBy(F.expr(block)).agg(
        *(F.expr(f"bit_or({bit})") for bit in bits)
    )
    probed, match_exprs = df, []
    for n, probe in enumerate(probes):
        block, bits = _bloom_position_sql(probe, n_blocks)
        words = [f"_word_{n}_{word_index}" for word_index in range(_WORDS_PER_BLOCK)]
        broadcast_blocks = F.broadcast(blocks.toDF(f"_block_{n}", *words))
        probed = probed.join(broadcast_blocks, F.expr(f"{block} = _block_{n}"), "left")
        match_exprs.append(
            " AND ".join(f"({word} & {bit}) != 0" for word, bit in zip(words, bits))
        )
    might_match = F.expr(f"coalesce({' OR '.join(match_exprs)}, false)")
    # Repacking and inlining each row stops the optimizer from pushing a later join below the filter.
    candidates = probed.filter(might_match).select(
        F.inline(F.array(F.struct(*df.columns)))
    )
    return BloomSplit(candidates, probed.filter(~might_match).select(df.columns))


def _bloom_position_sql(columns: Sequence[str], n_blocks: int) -> tuple[str, list[str]]:
    """Build SQL expressions for a key's block index and its bitmask in each word."""
    *word_hashes, block_hash = (
        f"shiftrightunsigned(xxhash64({', '.join(columns)}), {_BIT_INDEX_BITS * n})"
        for n in range(_WORDS_PER_BLOCK + 1)
    )
    bits = [
        f"shiftleft(1L, int({expr} & {(1 << _BIT_INDEX_BITS) - 1}))"
        for expr in word_hashes
    ]
    return f"{block_hash} % {n_blocks}", bits
