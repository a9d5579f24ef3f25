"""Approximate minimum vertex cover derived from a maximal matching."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.functions.draws import DEFAULT_SEED, random_long
from edgeloom.operators.graph import adjacency
from edgeloom.operators.independent_sets import ordered_independent_set
from edgeloom.operators.matching import random_matching, with_mates
from edgeloom.plans.joins import edges_within, join_on_end
from edgeloom.plans.snapshots import lookup, snapshot


def matching_vertex_cover(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each vertex of materialized simple edges with its ``mate`` and an ``in_cover`` flag.

    The matched vertices form a cover of at most twice the minimum size. Those without an unmatched
    neighbour are redundant, but no two adjacent ones can both be removed. Dropping a maximal
    independent set of them leaves a minimal cover.
    """
    vertices = snapshot(with_mates(edges, random_matching(edges, seed))).frame
    unmatched = lookup(vertices.filter("mate IS NULL").select("id"))
    required = join_on_end(adjacency(edges), unmatched, "neighbor", "left_semi").select(
        "id"
    )
    redundant = snapshot(
        vertices.filter("mate IS NOT NULL").join(required.distinct(), "id", "left_anti")
    )
    dropped = ordered_independent_set(
        redundant.frame,
        edges_within(edges, redundant.for_join()),
        lambda endpoint: random_long(seed, "spare", endpoint),
    )
    return vertices.join(
        dropped.selectExpr("id", "true AS dropped"), "id", "left"
    ).selectExpr("id", "mate", "mate IS NOT NULL AND dropped IS NULL AS in_cover")
