"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Exact duplicates are collapsed into one *node*, so they add no work to later steps.
2. Each node's MinHash signature is split into LSH bands. A shuffle on the band hashes forms the
   buckets, and nodes that share a bucket are candidates. A node is pruned from the large buckets if
   so many of its n-grams are exclusive to it that it provably has no link there.
3. The remaining nodes in large buckets are verified against a few representatives. This resolves
   all pairs within a *dense cluster* of near duplicates at once, whatever its size (see
   ``crowds``). The cluster id is stored in the ``circle`` column.
4. Candidates are partitioned into blocks of bounded size, co-locating likely matches. Two blocks
   that share a bucket form a *tile*, so every unresolved candidate pair is in exactly one tile.
5. A task verifies a tile on the full n-gram sets using matrix products, and emits one row per
   node: its link count and a node that it is connected to.

Pairs are never materialized as rows. Counting links is still quadratic in the size of a large
bucket where only some pairs are linked, but that work is spread over as many tiles as needed.
Deduplication needs no link counts, so its clusters include every node that is connected to the
leader within its block.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.batches import (
    HASH_MULTIPLIER_64,
    CLEAN_TEXT_SQL,
    doc_id,
    list_array,
    map_values,
    lengths_to_offsets,
    get_offsets,
    offsets_to_segment_ids,
)
from edgeloom.llm.boilerplate import count_exclusive_ngrams
from edgeloom.llm.crowds import (
    CLUSTER_SCHEMA,
    MembershipRule,
    all_connected,
    all_linked,
    find_dense_clusters,
)
from edgeloom.llm.gram_sets import NgramSets, label_components, count_intersections
from edgeloom.llm.groups import (
    join_groups,
    select_by_id_and_digest,
    materialize_lookup,
    text_digest,
)
from edgeloom.llm.words import Words
from edgeloom.operators.components import connected_components
from edgeloom.plans.settings import shuffle_partitions
from edgeloom.plans.snapshots import Snapshot, snapshot, table_snapshot
from edgeloom.sources.tables import create_summary_table

_MAX_HASHES = 324
# Blocks are sized for this many n-grams per node, so a longer text is weighted as several nodes.
_NGRAMS_PER_NODE = 512
# Each additional block in a group replicates the group's texts once more.
_MIN_FAIR_SHARE = 128
_IS_LARGE_BUCKET = "n_members > 64"
_NO_CLUSTER = -1


class SimilarityConfig(NamedTuple):
    """Match criteria and search parameters for the similarity join.

    Texts are lowercased and split into words on ASCII whitespace. A text with fewer than ``n``
    words yields a single n-gram of all its words. ``recall`` is the probability of finding a pair
    exactly at the ``threshold``; more similar pairs are missed far less often, and there are no
    false positives. ``block_nodes`` limits the block size, and therefore task memory, without
    affecting results.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 1 - 1e-7
    block_nodes: int = 512
    seed: int = 42

    @property
    def least(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator()


class _SimilarityGraph(NamedTuple):
    """Input ``rows`` with digests, ``nodes`` with components, and partial counts of ``links``."""

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``kept`` per document.

    ``n_links`` counts the other rows whose text is identical or meets the similarity threshold. A
    class is a connected component of linked rows. Its ``class_id`` is its smallest document id, and
    that document is marked ``kept``.

    Null and empty texts are treated as equal; a text without words only matches exact duplicates.
    Repeated rows count as duplicates, and each is returned. ``class_id`` is null only if all ids in
    the class are null. Extra columns are ignored, and empty input produces empty output.
    """
    classes = _assign_classes(_build_similarity_graph(docs, similarity, all_linked))
    return classes.select("doc_id", "class_id", "n_links", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class, with all columns, even if ids are null or duplicated."""
    nodes = _build_similarity_graph(docs, similarity, all_connected).nodes
    # The bitwise complement sorts the smallest id last and nulls first. The digest breaks ties.
    best = F.expr("max(struct(~first_id AS lead, digest, tied)) AS best")
    representatives = nodes.groupBy("component").agg(best)
    return select_by_id_and_digest(
        docs,
        representatives.selectExpr("~best.lead AS doc_id", "best.digest", "best.tied"),
    )


def choose_banding(threshold: float, recall: float) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` at ``threshold``.

    More rows per band yield fewer dissimilar candidates, so this uses as many as the signature
    length allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1], and the recall in (0, 1)")

    def count_bands(n_rows: int) -> int:
        collision_prob = threshold**n_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )

    n_rows = next(
        n_rows
        for n_rows in itertools.count(1)
        if (n_rows + 1) * count_bands(n_rows + 1) > _MAX_HASHES
    )
    return count_bands(n_rows), n_rows


def _build_similarity_graph(
    docs: DataFrame, similarity: SimilarityConfig, membership_rule: MembershipRule
) -> _SimilarityGraph:
    """Collapse exact duplicates, link similar texts and compute connected components."""
    banding = choose_banding(similarity.threshold, similarity.recall)
    texts = docs.select(
        doc_id(), text_digest().alias("digest"), F.expr(CLEAN_TEXT_SQL).alias("text")
    )
    signatures = table_snapshot(
        map_values(
            texts,
            lambda batch: _compute_signatures(batch, similarity, *banding),
            "n_grams bigint, bands array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id())
    ).frame
    # The smallest id is tied if its first and last rows differ.
    first_row_sql, last_row_sql = (
        f"min_by(row, struct(doc_id IS NULL, doc_id, {order}))"
        for order in ("row", "-row")
    )
    nodes = table_snapshot(
        signatures.groupBy("digest")
        .agg(
            F.expr("count(1) AS n_copies"),
            F.expr("min(doc_id) AS first_id"),
            F.expr(f"{first_row_sql} != {last_row_sql} AS tied"),
            F.expr("first(n_grams) AS n_grams"),
            F.expr("first(bands) AS bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    ).frame
    links = _find_links(texts, nodes.drop("tied"), similarity, membership_rule).frame
    spanning_edges = links.filter("node != root").selectExpr(
        "node AS src", "root AS dst"
    )
    components = connected_components(snapshot(spanning_edges.distinct()))
    labels = materialize_lookup(components.selectExpr("id AS node", "component"))
    labelled_nodes = nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return _SimilarityGraph(
        signatures.select("doc_id", "digest"), labelled_nodes, links
    )


def _assign_classes(graph: _SimilarityGraph) -> DataFrame:
    """Assign each document a class. ``n_links`` is valid only for ``all_linked`` clusters."""
    link_counts = graph.links.groupBy("node").agg(F.expr("sum(n_links) AS n_links"))
    labelled_nodes = snapshot(
        graph.nodes.join(link_counts, "node", "left").selectExpr(
            "digest",
            "n_copies",
            "first_id",
            "component",
            "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    ).frame
    classes = labelled_nodes.groupBy("component").agg(
        F.expr("count(1) AS n_members"),
        F.expr("min(first_id) AS class_id"),
        F.expr("sum(n_copies) AS class_size"),
    )
    classes_by_digest = join_groups(labelled_nodes, classes, "component").withColumn(
        "n_members", F.col("n_copies")
    )
    doc_classes = join_groups(graph.rows, classes_by_digest, "digest")
    return doc_classes.withColumn("kept", F.expr("doc_id <=> class_id"))


def _find_links(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    membership_rule: MembershipRule,
) -> Snapshot:
    """Return rows of a ``node``, a partial ``n_links`` count and a ``root`` it is connected to."""
    spark = nodes.sparkSession
    shared = _find_shared_buckets(nodes)
    candidates = _get_candidate_texts(texts, nodes, shared)
    # Use smaller blocks if a tile would otherwise exceed one task's share of the nodes.
    fair_share = max(
        candidates.rows // (2 * shuffle_partitions(spark)), _MIN_FAIR_SHARE
    )
    block_weight = min(similarity.block_nodes, fair_share)
    clusters = create_summary_table(spark, [], CLUSTER_SCHEMA)
    if candidates.measures["crowded_grams"]:
        shared = _without_loners(shared, candidates, similarity)
        large_buckets = shared.filter(_IS_LARGE_BUCKET)
        n = similarity.n
        threshold = similarity.least
        dense_clusters = find_dense_clusters(
            large_buckets, candidates.frame, membership_rule, n, threshold, block_weight
        )
        clusters = snapshot(dense_clusters).frame
    planned = candidates.frame.join(_plan_tiles(shared, clusters, block_weight), "node")
    return snapshot(
        _verify(planned, similarity).union(_count_intra_cluster_links(clusters))
    )


def _compute_signatures(
    texts: pa.Array, similarity: SimilarityConfig, n_bands: int, n_rows: int
) -> list:
    """Return each text's n-gram count and MinHash band hashes (empty if it has no n-grams)."""
    hashes, offsets = Words.of(pc.utf8_lower(texts)).gram_hashes(similarity.n)
    ngrams = (hashes >> np.uint64(32)).astype(np.uint32)
    has_ngrams = np.diff(offsets) > 0
    starts = offsets[:-1][has_ngrams]
    # The hashes are already uniform, so an odd multiplier suffices as a random permutation.
    rng = np.random.default_rng(similarity.seed)
    multipliers = rng.integers(1 << 32, size=(n_bands, n_rows), dtype=np.uint32) | 1
    bands = np.repeat(np.arange(n_bands, dtype=np.uint64)[:, None], len(starts), axis=1)
    permuted = np.empty_like(ngrams)
    for band, row in np.ndindex(multipliers.shape):
        np.multiply(ngrams, multipliers[band, row], out=permuted)
        bands[band] = bands[band] * HASH_MULTIPLIER_64 + np.minimum.reduceat(
            permuted, starts
        )
    band_lists = list_array(
        bands.T.ravel().view(np.int64), lengths_to_offsets(has_ngrams * n_bands)
    )
    return [np.diff(offsets), band_lists]


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` in each ``band`` bucket with ``n_members`` above one.

    A bucket's ``anchor`` is its smallest node id.
    """
    entries = nodes.selectExpr(
        "explode(bands) AS band",
        "node",
        f"ceil(n_grams / {_NGRAMS_PER_NODE}) AS weight",
    )
    buckets = entries.groupBy("band").agg(
        F.expr("count(1) AS n_members"), F.expr("min(node) AS anchor")
    )
    return snapshot(join_groups(entries, buckets.filter("n_members > 1"), "band")).frame


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, shared: DataFrame
) -> Snapshot:
    """Return one ``text`` per node in ``shared``; ``crowded`` flags nodes in any large bucket."""
    large_bucket_flags = shared.groupBy("node").agg(
        F.expr(f"any({_IS_LARGE_BUCKET}) AS crowded")
    )
    candidates = snapshot(large_bucket_flags.join(nodes.drop("bands"), "node"))
    candidate_keys = candidates.for_join().selectExpr("digest AS wanted", "first_id")
    return snapshot(
        texts.join(
            candidate_keys, F.expr("digest = wanted AND doc_id <=> first_id"), "semi"
        )
        .groupBy("digest")
        .agg(F.expr("first(text) AS text"))
        .join(candidates.frame, "digest"),
        crowded_grams="sum(if(crowded, n_grams, 0))",
    )


def _without_loners(
    shared: DataFrame, candidates: Snapshot, similarity: SimilarityConfig
) -> DataFrame:
    """Prune nodes from large buckets if they share too few n-grams with the other members."""
    large_bucket_nodes = candidates.frame.filter("crowded")
    threshold = similarity.least
    # n_grams includes repeated n-grams, which can only overestimate the overlap.
    pruned_nodes = (
        count_exclusive_ngrams(
            large_bucket_nodes, similarity.n, candidates.measures["crowded_grams"]
        )
        .join(large_bucket_nodes.select("node", "n_grams"), "node")
        .filter(
            f"(n_grams - n_own) * {threshold.denominator} < n_grams * {threshold.numerator}"
        )
        .selectExpr("node AS loner")
    )
    return snapshot(
        shared.join(
            pruned_nodes, F.expr(f"node = loner AND {_IS_LARGE_BUCKET}"), "anti"
        )
    ).frame


def _count_intra_cluster_links(clusters: DataFrame) -> DataFrame:
    """Count each node's links to the other rows in its cluster, using the smallest node as root."""
    totals = clusters.groupBy("circle").agg(
        F.expr("count(1) AS n_members"),
        F.expr("sum(n_copies) AS n_rows"),
        F.expr("min(node) AS root"),
    )
    members = join_groups(clusters, totals, "circle")
    return members.selectExpr("node", "n_rows - n_copies AS n_links", "root")


def _assign_blocks(
    shared: DataFrame, clusters: DataFrame, block_weight: int
) -> DataFrame:
    """Return the cluster id (``circle``) and ``block`` of each node in ``shared``.

    A block holds either nodes of a single cluster or only unclustered nodes. Unclustered nodes are
    grouped by the smallest anchor of their buckets. This only reduces text replication: any other
    block assignment would produce the same links.
    """
    node_anchors = snapshot(
        shared.groupBy("node")
        .agg(F.expr("first(weight) AS weight"), F.expr("min(anchor) AS anchor"))
        .join(clusters, "node", "left")
        # Node ids are non-negative, so complemented cluster ids cannot collide with anchors.
        .withColumn("anchor", F.expr("coalesce(~circle, anchor)"))
    ).frame
    anchor_counts = node_anchors.groupBy("anchor").agg(
        F.expr("count(1) AS n_members"),
        F.expr(f"ceil(sum(weight) / {block_weight}) AS n_blocks"),
    )
    return join_groups(node_anchors, anchor_counts, "anchor").selectExpr(
        "node",
        f"coalesce(circle, {_NO_CLUSTER}) AS circle",
        "xxhash64(anchor, pmod(xxhash64(node), n_blocks)) AS block",
    )


def _plan_tiles(shared: DataFrame, clusters: DataFrame, block_weight: int) -> DataFrame:
    """Plan the block comparisons for each node with unresolved candidate pairs.

    Returns the node's ``block``, the ``bands`` of those pairs and the ``blocks`` to compare with.
    The ``party`` key groups a bucket's nodes by cluster, with one group for unclustered nodes. Each
    group is compared with every block in the bucket except those of its own cluster.
    """
    blocks = materialize_lookup(_assign_blocks(shared, clusters, block_weight))
    assignments = shared.select("band", "node").join(blocks, "node")
    assignments = snapshot(assignments).frame.withColumn(
        "party", F.struct("band", "circle")
    )
    bucket_groups = assignments.groupBy("party").agg(
        F.expr("count(1) AS n_members"), F.expr("collect_set(block) AS blocks")
    )
    target_groups_sql = f"filter(parties, one -> one.party != own.party OR one.party.circle = {_NO_CLUSTER})"
    comparisons = (
        bucket_groups.groupBy("party.band")
        .agg(F.expr("collect_list(struct(party, n_members, blocks)) AS parties"))
        .selectExpr("explode(parties) AS own", "parties")
        .selectExpr(
            "own.party",
            "own.n_members",
            f"flatten({target_groups_sql}.blocks) AS blocks",
        )
        .filter("size(blocks) > 0")
    )
    return (
        join_groups(assignments, comparisons, "party")
        .groupBy("node", "block")
        .agg(
            F.expr("collect_list(band) AS bands"),
            F.expr("array_distinct(flatten(collect_list(blocks))) AS blocks"),
        )
    )


def _verify(planned: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Shuffle each node's text to all of its tiles and verify their candidate pairs.

    The repartition is explicit because near duplicates compress so well that adaptive query
    execution would coalesce their tiles into too few tasks.
    """
    return (
        planned.selectExpr(
            "node", "n_copies", "bands", "text", "block", "explode(blocks) AS other"
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .repartition(shuffle_partitions(planned.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, similarity),
            "node bigint, n_links bigint, root bigint",
        )
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    node_ids, n_copies, block_ids, other_block_ids = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block", "other")
    )
    bands = tile["bands"].combine_chunks()
    hashes = bands.flatten().to_numpy()
    row_indices = offsets_to_segment_ids(get_offsets(bands))
    order = np.argsort(hashes)
    is_candidate = count_intersections(hashes[order], row_indices[order], len(tile)) > 0
    is_candidate &= other_block_ids[:, None] == block_ids
    ngram_sets = NgramSets(tile["text"].combine_chunks(), similarity.n)
    adjacency = is_candidate & ngram_sets.links(similarity.least)
    columns = {
        "node": node_ids,
        "n_links": adjacency @ n_copies,
        "root": node_ids[label_components(adjacency)],
    }
    return pa.table(columns).filter(adjacency.any(axis=1))
