"""Find dense clusters of near-duplicates in linear rather than quadratic time.

Members of oversized MinHash buckets are grouped under their most representative node, the leader.
A reference sample (``panel``) of the leader and a few sampled members is replicated to every block
of the group, so a membership rule can assign nodes to the cluster (``circle``) using only their
own block. Members of the same cluster then need no pairwise comparison. The choice of leaders and
samples affects only performance, never which documents match.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.gram_sets import NgramSets, label_components
from edgeloom.llm.groups import join_groups, materialize_lookup
from edgeloom.plans.settings import shuffle_partitions
from edgeloom.plans.snapshots import snapshot

CLUSTER_SCHEMA = "node bigint, n_copies bigint, circle bigint"

_REFERENCE_SAMPLE_SIZE = 8

MembershipRule = Callable[[NgramSets, pa.Table, Fraction], np.ndarray]


def all_linked(sets: NgramSets, block: pa.Table, least: Fraction) -> np.ndarray:
    """Flag texts guaranteed to form a clique, so their edges can be counted directly."""
    return sets.near_centre(block["on_panel"].to_numpy(), least)


def all_connected(sets: NgramSets, block: pa.Table, least: Fraction) -> np.ndarray:
    """Flag texts in the leader's connected component, which is enough to assign their cluster."""
    labels = label_components(sets.links(least))
    return (
        labels
        == labels[np.argmax(block["node"].to_numpy() == block["leader"].to_numpy())]
    )


def find_dense_clusters(
    bucket_entries: DataFrame,
    texts: DataFrame,
    membership_rule: MembershipRule,
    n: int,
    least: Fraction,
    block_weight: int,
) -> DataFrame:
    """Return each clustered ``node`` with its ``n_copies`` and cluster id (``circle``).

    ``bucket_entries`` has one row per ``node`` and oversized ``band``, with the node's ``weight``
    and the band's ``n_members``. ``texts`` has each node's ``text`` and ``n_copies``. Both are
    read multiple times. ``least`` is the minimum Jaccard similarity for a match.
    """

    def select_cluster_members(block: pa.Table) -> pa.Table:
        is_member = membership_rule(
            NgramSets(block["text"].combine_chunks(), n), block, least
        )
        members = block.select(["node", "n_copies", "leader"]).rename_columns(
            {"leader": "circle"}
        )
        return members.filter(is_member & ~block["on_panel"].to_numpy())

    return (
        _assign_blocks(snapshot(_assign_leaders(bucket_entries)).frame, block_weight)
        .join(texts.select("node", "n_copies", "text"), "node")
        .withColumn("block", F.explode(F.sequence("first_block", "last_block")))
        .repartition(shuffle_partitions(texts.sparkSession), "leader", "block")
        .groupBy("leader", "block")
        .applyInArrow(select_cluster_members, CLUSTER_SCHEMA)
    )


def _assign_leaders(bucket_entries: DataFrame) -> DataFrame:
    """Pick each node's ``leader``: the node in its buckets with the largest total bucket size."""
    node_scores = bucket_entries.groupBy("node").agg(
        F.expr("sum(n_members) AS company")
    )
    members = bucket_entries.select("band", "node", "weight")
    bucket_leaders = (
        members.join(materialize_lookup(node_scores), "node")
        .groupBy("band")
        .agg(
            F.expr("count(1) AS n_members"),
            F.expr("max(struct(company, node)) AS front"),
        )
    )
    return (
        join_groups(members, bucket_leaders, "band")
        .groupBy("node", "weight")
        .agg(F.expr("max(front).node AS leader"))
    )


def _assign_blocks(node_leaders: DataFrame, block_weight: int) -> DataFrame:
    """Assign each node to one block, and replicate ``on_panel`` nodes to all its group's blocks."""
    sample_sql = ", ".join(
        f"min_by(node, xxhash64({seed}, node))"
        for seed in range(_REFERENCE_SAMPLE_SIZE)
    )
    groups = node_leaders.groupBy("leader").agg(
        F.expr("count(1) AS n_members"),
        F.expr(f"ceil(sum(weight) / {block_weight}) AS n_blocks"),
        F.expr(f"array_distinct(array(leader, {sample_sql})) AS panel"),
    )
    block = "pmod(xxhash64(node), n_blocks)"
    members = join_groups(node_leaders, groups.drop("panel"), "leader").selectExpr(
        "node",
        "leader",
        f"{block} AS first_block",
        f"{block} AS last_block",
        "false AS on_panel",
    )
    return members.union(
        groups.selectExpr("explode(panel)", "leader", "0", "n_blocks - 1", "true")
    )
