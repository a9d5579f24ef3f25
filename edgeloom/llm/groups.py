"""Skew-aware joins between rows and their groups, where one group may dominate the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.settings import BROADCAST_MAX_ROWS, shuffle_partitions
from edgeloom.plans.snapshots import snapshot

# Salting more finely than this would replicate group rows for no gain.
_MIN_MEMBERS_PER_PART = 100
# A job joins many lookup tables, which all share one broadcast limit.
_TYPICAL_JOIN_COUNT = 32


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's raw text, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame for use as one of a job's many lookup tables."""
    return snapshot(lookup_df).for_join(_TYPICAL_JOIN_COUNT)


def join_groups(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join ``members`` to ``groups`` on ``key``, salting skewed keys.

    ``groups`` has one row per ``key``, with its ``n_members``. A group that would fill more than
    one partition is salted across as many as it needs. There are fewer such groups than
    partitions, which bounds the broadcast list of hot keys. With few groups and few members,
    ``groups`` is broadcast in full, since even a small shuffle costs one task per partition.
    """
    groups_snapshot = snapshot(
        groups, total="coalesce(sum(n_members), 0)", largest="max(n_members)"
    )
    broadcast_limit = BROADCAST_MAX_ROWS.get(groups_snapshot.spark)
    # A group row may hold an element per member, so members also count towards the limit.
    if (
        max(
            groups_snapshot.rows * _TYPICAL_JOIN_COUNT,
            groups_snapshot.measures["total"],
        )
        <= broadcast_limit
    ):
        return members.join(F.broadcast(groups_snapshot.frame), key)
    n_partitions = shuffle_partitions(groups_snapshot.spark)
    rows_per_partition = max(
        _MIN_MEMBERS_PER_PART,
        math.ceil(groups_snapshot.measures["total"] / n_partitions),
    )
    if (groups_snapshot.measures["largest"] or 0) <= rows_per_partition:
        return members.join(groups_snapshot.frame, key)
    n_salts = F.ceil(F.col("n_members") / rows_per_partition)
    hot_keys = groups_snapshot.frame.filter(n_salts > 1).select(
        key, n_salts.alias("_parts")
    )
    salt = F.pmod(F.xxhash64(*members.columns), F.coalesce("_parts", F.lit(1)))
    salted_members = members.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", salt
    )
    replicated_groups = groups_snapshot.frame.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_members.join(replicated_groups, [key, "_salt"]).drop(
        "_parts", "_salt"
    )


def deduplicate_by_group(
    docs: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    """Keep one row of ``docs`` per group, matched to ``candidates`` on ``doc_id`` and ``digest``.

    A group has multiple candidates only when ids are duplicated or null. Ties are broken by the
    largest digest, then arbitrarily. ``candidates`` is evaluated once, eagerly.
    """
    selected_keys = candidates.groupBy(group_col).agg(
        F.max(F.struct("doc_id", "digest")).alias("row"), F.expr("count(1) > 1 AS tied")
    )
    return select_by_id_and_digest(docs, selected_keys.select("row.*", "tied"))


def select_by_id_and_digest(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` and ``digest`` in ``selected_keys``.

    ``selected_keys`` must have unique digests, with ``tied`` set where multiple rows match. It is
    evaluated once, eagerly.
    """
    keys_snapshot = snapshot(selected_keys, n_tied="count_if(tied)")

    def select_matching_rows(condition: str) -> DataFrame:
        hashed_df = docs.select(
            F.struct("*").alias("row"), text_digest().alias("row_digest")
        )
        join_condition = F.expr("row.doc_id <=> doc_id AND row_digest = digest")
        return hashed_df.join(
            keys_snapshot.frame.filter(condition), join_condition, "semi"
        )

    result_df = select_matching_rows("NOT tied").select("row")
    if keys_snapshot.measures["n_tied"]:
        resolved_ties = (
            select_matching_rows("tied")
            .groupBy("row_digest")
            .agg(F.first("row").alias("row"))
        )
        result_df = result_df.union(resolved_ties.select("row"))
    return result_df.select("row.*")
