"""Repair invalid or incomplete results so they are valid and maximal, preserving valid parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.claims import get_valid_pairs
from edgeloom.operators.components import connected_components
from edgeloom.operators.graph import graph_vertices
from edgeloom.operators.independent_sets import (
    by_id,
    find_excluded_vertices,
    ordered_independent_set,
)
from edgeloom.operators.matching import (
    materialize_matching,
    materialize_random_matching,
)
from edgeloom.operators.neighborhoods import (
    VertexSets,
    closed_neighborhood,
    inner_edges,
)
from edgeloom.plans.joins import GroupKeys, edges_avoiding, join_on_end
from edgeloom.plans.snapshots import Snapshot, lookup, snapshot


def find_missing_pairs(
    edges: DataFrame,
    matching: Snapshot,
    seed: int | None = None,
    keys: Sequence[str] = (),
    owners: GroupKeys | None = None,
) -> Snapshot:
    """Return edges that make ``matching`` maximal, chosen randomly if seeded, else in id order.

    ``owners`` holds the values of the single group key when all matchings share the same ``edges``.
    """
    matched = matching.ids(keys=keys)
    if owners is None:
        unmatched = edges_avoiding(edges, matched.for_join(), keys)
    else:
        unmatched = owners.edges_avoiding(
            edges, lookup(owners.masks(matched.frame.dropna()))
        )
    if seed is None:
        return materialize_matching(unmatched, keys=keys)
    return materialize_random_matching(unmatched, seed, keys)


def repair_matchings(edges: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Extend each candidate's valid pairs to a maximal matching, adding edges in id order.

    ``edges`` must be materialized and form a simple graph.
    """
    valid_pairs = get_valid_pairs(edges, candidates, [key])
    added = find_missing_pairs(
        edges, valid_pairs, keys=[key], owners=GroupKeys(candidates, key)
    )
    return valid_pairs.frame.selectExpr("*", "false AS is_added").unionByName(
        added.frame.selectExpr("*", "true AS is_added")
    )


def repair_independent_sets(edges: DataFrame, sets: VertexSets) -> DataFrame:
    """Make each set maximal and independent, selecting in id order with existing members first.

    ``edges`` must be materialized and form a simple graph.
    """
    keys, vertex_keys = sets.keys, [*sets.keys, "id"]
    vertices = snapshot(graph_vertices(edges))
    known_members = sets.members.join(vertices.for_join(), "id")
    retained_members = ordered_independent_set(
        known_members, inner_edges(edges, sets), by_id, keys
    )
    neighborhood = snapshot(
        closed_neighborhood(edges, VertexSets(retained_members, *keys))
    )
    residual = sets.edges_avoiding(edges, neighborhood.frame)
    added = (
        sets.give_each(vertices.frame)
        .join(neighborhood.for_join(), vertex_keys, "left_anti")
        .join(
            find_excluded_vertices(residual, by_id, keys).for_join(),
            vertex_keys,
            "left_anti",
        )
    )
    return (
        neighborhood.frame.filter("is_member")
        .selectExpr(*vertex_keys, "false AS is_added")
        .unionByName(added.selectExpr(*vertex_keys, "true AS is_added"))
    )


def merge_matchings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two matchings into one at least as large as either, preserving all columns.

    Each connected component of their union is a path or a cycle. For each component, keep the
    pairs of the matching that contributes more edges, breaking ties in favor of ``first``.
    """
    pairs = snapshot(
        first.selectExpr("*", "1 AS vote").unionByName(
            second.selectExpr("*", "-1 AS vote")
        )
    )
    labeled = snapshot(
        join_on_end(pairs.frame, connected_components(pairs), "src")
    ).frame
    majority = labeled.groupBy("component").agg(
        F.expr("if(sum(vote) >= 0, 1, -1) AS vote")
    )
    return labeled.join(lookup(majority), ["component", "vote"], "left_semi").select(
        first.columns
    )
