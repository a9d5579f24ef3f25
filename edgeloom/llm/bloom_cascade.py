"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level holds the member keys. The second holds the first level's false positives among the
rest of the universe, the third holds the members that pass the second, and so on until no false
positives remain. A key in the universe is a member if and only if it passes an odd number of levels
before being rejected.

Levels are built and queried using only Spark's built-in functions. Together they use a few bits per
member, times the log of the universe-to-member size ratio, and are embedded in the query plan.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.literals import long_array
from edgeloom.plans.snapshots import Snapshot, snapshot

# After the first level, one hash per key gives the smallest cascade.
_LATER_LEVEL_ERROR_RATE = 0.5


class _BloomLevel(NamedTuple):
    """A Bloom filter stored as 64-bit ``words``, using its level ``number`` as the hash seed."""

    number: int
    n_hashes: int
    words: list[int]

    def hashes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.n_hashes))

    def place(self, key: Column, hash_index: Column) -> tuple[Column, Column]:
        """Return the word index and bit position that ``key`` hashes to."""
        hash_value = F.xxhash64(F.lit(self.number), hash_index, key)
        word = F.pmod(F.shiftright(hash_value, 6), F.lit(len(self.words)))
        return word.cast("int"), hash_value.bitwiseAND(63).cast("int")

    def passes(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            word, bit = self.place(key, hash_index)
            return F.bit_get(long_array(self.words)[word], bit) == 1

        return F.forall(self.hashes(), is_bit_set)


class BloomCascade:
    """Distinguishes the keys in ``members`` from the other keys in ``universe``.

    Both tables have a single non-null ``key`` column, which may contain duplicates. The result is
    undefined for keys in neither table. Raises ``ValueError`` before collecting any level that
    would make the cascade exceed ``max_bytes``.
    """

    def __init__(
        self, members: DataFrame, universe: DataFrame, max_bytes: int = 32 << 20
    ):
        self.levels: list[_BloomLevel] = []
        level_keys = snapshot(members.distinct())
        probe_keys = universe
        # Size the first level to yield about as many false positives as there are members.
        error_rate = min(
            _LATER_LEVEL_ERROR_RATE,
            math.sqrt(2) * level_keys.rows / max(probe_keys.count(), 1),
        )
        while level_keys.rows:
            n_hashes = round(-math.log2(error_rate))
            n_words = math.ceil(level_keys.rows * n_hashes / math.log(2) / 64)
            if self.n_bytes + 8 * n_words > max_bytes:
                raise ValueError(f"The filter would take more than {max_bytes} bytes")
            level = _populate_level(
                _BloomLevel(len(self.levels), n_hashes, [0] * n_words), level_keys.frame
            )
            self.levels.append(level)
            positives = probe_keys.filter(level.passes(F.col("key")))
            level_keys, probe_keys = (
                _exclude_keys(positives, level_keys.frame),
                level_keys.frame,
            )
            error_rate = _LATER_LEVEL_ERROR_RATE

    @property
    def n_bytes(self) -> int:
        return 8 * sum(len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.number % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _populate_level(level: _BloomLevel, keys: DataFrame) -> _BloomLevel:
    word, bit = level.place(F.col("key"), F.col("nth_hash"))
    bitmasks = (
        keys.select("key", F.explode(level.hashes()).alias("nth_hash"))
        .select(word.alias("word"), bit.alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))"))
    )
    for index, bitmask in bitmasks.collect():
        level.words[index] = bitmask
    return level


def _exclude_keys(keys: DataFrame, excluded: DataFrame) -> Snapshot:
    """Return the distinct ``keys`` not in ``excluded``, combining duplicates before the shuffle."""
    flagged = keys.withColumn("out", F.lit(False)).union(
        excluded.withColumn("out", F.lit(True))
    )
    aggregated = flagged.groupBy("key").agg(F.expr("bool_or(out) AS out"))
    return snapshot(aggregated.filter("NOT out").select("key"))
