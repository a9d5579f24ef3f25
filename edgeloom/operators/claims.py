"""Reports on claims: externally supplied matchings, each identified by a key column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import canonicalize_edges, graph_vertices, simple_edges
from edgeloom.plans.joins import GroupKeys, edges_avoiding
from edgeloom.plans.snapshots import Snapshot, lookup, snapshot


def get_claimed_edges(
    edges: DataFrame, claims: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each claim's distinct pairs that exist in the simple ``edges``."""
    return simple_edges(claims, keys).join(edges.select("src", "dst"), ["src", "dst"])


def get_valid_pairs(
    edges: DataFrame, claims: DataFrame, keys: Sequence[str] = ()
) -> Snapshot:
    """Return each claim's distinct pairs in the simple ``edges``, dropping any that share a vertex."""
    claimed_edges = snapshot(get_claimed_edges(edges, claims, keys)).frame
    shared_vertices = lookup(
        vertex_degrees(claimed_edges, keys).filter("degree > 1").drop("degree")
    )
    return snapshot(
        edges_avoiding(claimed_edges, shared_vertices, keys).select(*keys, "src", "dst")
    )


def matching_overlap(claims: DataFrame, key: str) -> DataFrame:
    """Return intersection size, union size and Jaccard similarity for all ``claim_a < claim_b``."""
    # Pre-aggregate edges by the set of claims that contain them, so that only those few sets
    # are exploded rather than every edge.
    claim_set_counts = (
        canonicalize_edges(claims, keep=[key])
        .groupBy("src", "dst")
        .agg(F.expr(f"sort_array(collect_set({key})) AS owners"))
        .groupBy("owners")
        .agg(F.expr("count(1) AS n_pairs"))
    )
    intersections = snapshot(
        claim_set_counts.selectExpr("*", "explode(owners) AS claim_a")
        .selectExpr("claim_a", "explode(owners) AS claim_b", "n_pairs")
        .unionByName(
            claims.selectExpr(f"{key} AS claim_a", f"{key} AS claim_b", "0L AS n_pairs")
        )
        .filter("claim_a <= claim_b")
        .groupBy("claim_a", "claim_b")
        .agg(F.expr("sum(n_pairs) AS n_common"))
    ).frame
    sizes = intersections.filter("claim_a = claim_b")
    union_size_sql = "size_a + size_b - n_common"
    return (
        GroupKeys(sizes, "claim_b")
        .give_each(sizes.selectExpr("claim_a", "n_common AS size_a"))
        .filter("claim_a < claim_b")
        .join(sizes.selectExpr("claim_b", "n_common AS size_b"), "claim_b")
        .join(intersections, ["claim_a", "claim_b"], "left")
        .fillna(0, ["n_common"])
        .selectExpr(
            "claim_a",
            "claim_b",
            "n_common",
            f"{union_size_sql} AS n_either",
            f"try_divide(n_common, {union_size_sql}) AS agreement",
        )
    )


def coverage_by_degree(edges: DataFrame, claims: DataFrame, key: str) -> DataFrame:
    """Return the fraction of vertices matched per claim and power-of-two degree bucket.

    Expects materialised simple edges.
    """
    bucket_sql = "shiftleft(1L, length(bin(degree)) - 1) AS degree_band"
    buckets = snapshot(vertex_degrees(edges).selectExpr("id", bucket_sql))
    bucket_sizes = buckets.frame.groupBy("degree_band").agg(
        F.expr("count(1) AS n_vertices")
    )
    matched = graph_vertices(get_claimed_edges(edges, claims, [key]), [key])
    return (
        GroupKeys(claims, key)
        .give_each(bucket_sizes)
        .unionByName(matched.join(buckets.for_join(), "id"), allowMissingColumns=True)
        .groupBy(key, "degree_band")
        .agg(F.expr("max(n_vertices) AS n_vertices"), F.expr("count(id) AS n_matched"))
        .selectExpr("*", "n_matched / n_vertices AS matched_share")
    )
