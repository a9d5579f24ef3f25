"""Augment a matching along paths of length three, swapping one matched edge for two.

A *free* vertex is an unmatched one. A matched edge is augmentable if each of its endpoints can be
paired with a different free neighbour.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED, random_long
from edgeloom.operators.graph import adjacency, canonicalize_edges
from edgeloom.operators.repair import find_missing_pairs
from edgeloom.plans.joins import join_on_end
from edgeloom.plans.snapshots import Snapshot, concatenate, snapshot


def find_augmentable_edges(
    edges: DataFrame, matching: Snapshot, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the augmentable matched edges, with the number of free neighbours of each endpoint.

    Expects simple edges. ``keys`` absent from ``edges`` distinguish matchings of the same graph.
    """
    return (
        _find_free_neighbors(edges, matching, keys)
        .groupBy(*keys, "src", "dst")
        .agg(
            F.expr("count_if(at_src) AS n_free_src"),
            F.expr("count_if(NOT at_src) AS n_free_dst"),
            F.expr("min(free) < max(free) AS has_two"),
        )
        .filter("n_free_src > 0 AND n_free_dst > 0 AND has_two")
        .drop("has_two")
    )


def augment_matching(
    edges: DataFrame,
    matching: Snapshot,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Extend a matching of materialised simple edges until it is maximal with no augmentable edge.

    Matched vertices stay matched. The result is at least two thirds the size of a maximum matching.
    """
    added = find_missing_pairs(edges, matching, seed, keys)
    maximal = concatenate([matching, added])
    # Each edge added by a swap has an endpoint with no free neighbours, so candidates only shrink.
    candidates = snapshot(_find_free_neighbors(edges, maximal, keys))
    swaps = []
    for iteration in itertools.count():
        swaps.append(
            snapshot(_select_disjoint_swaps(candidates.frame, seed + iteration, keys))
        )
        if not swaps[-1].rows:
            break
        used_ids = swaps[-1].ids(("src", "src_free", "dst_free"), keys).for_join()
        remaining = join_on_end(candidates.frame, used_ids, "src", "left_anti", keys)
        candidates = snapshot(
            join_on_end(remaining, used_ids, "free", "left_anti", keys)
        )
    all_swaps = concatenate(swaps)
    new_edges_sql = (
        "array(struct(src AS a, src_free AS b), struct(dst AS a, dst_free AS b))"
    )
    new_edges = canonicalize_edges(
        all_swaps.frame.selectExpr(*keys, f"inline({new_edges_sql})"), "a", "b", keys
    )
    unchanged_edges = maximal.frame.join(
        all_swaps.for_join(), [*keys, "src", "dst"], "left_anti"
    )
    return unchanged_edges.select(new_edges.columns).unionByName(new_edges)


def _find_free_neighbors(
    edges: DataFrame, matching: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """List the ``free`` neighbours of each matched edge; ``at_src`` flags neighbours of ``src``."""
    graph_keys = [key for key in keys if key in edges.columns]
    mates = Snapshot(
        adjacency(matching.frame, keys, other="mate"), 2 * matching.rows
    ).for_join()
    neighbors = adjacency(edges, graph_keys, other="free").join(
        mates, [*graph_keys, "id"]
    )
    free_neighbors = join_on_end(
        neighbors, mates.drop("mate"), "free", "left_anti", keys
    )
    return canonicalize_edges(
        free_neighbors, "id", "mate", keep=[*keys, "id < mate AS at_src", "free"]
    )


def _select_disjoint_swaps(
    candidates: DataFrame, seed: int, keys: Sequence[str]
) -> DataFrame:
    """Propose a random swap per matched edge and keep those ranked first at both free vertices."""
    priority = random_long(seed, "wing", "src", "free")
    # Two choices per endpoint are enough to find distinct free vertices whenever they exist.
    choices = (
        F.expr(f"{agg}_by(free, if({predicate}, {priority}, NULL)) AS {endpoint}_{agg}")
        for endpoint, predicate in (("src", "at_src"), ("dst", "NOT at_src"))
        for agg in ("min", "max")
    )
    proposals = (
        candidates.groupBy(*keys, "src", "dst")
        .agg(*choices)
        .selectExpr("*", "if(src_min = dst_min, dst_max, dst_min) AS dst_free")
        .selectExpr("*", "if(src_min = dst_free, src_max, src_min) AS src_free")
        .filter("src_free != dst_free")
    )
    swap_columns = ("src", "dst", "src_free", "dst_free")
    best_swap_sql = f"min(struct({random_long(seed, 'swap', 'src')}, {', '.join(swap_columns)})) AS swap"
    return (
        proposals.selectExpr("*", "explode(array(src_free, dst_free)) AS free")
        .groupBy(*keys, "free")
        .agg(F.expr(best_swap_sql))
        .groupBy(*keys, *(f"swap.{column}" for column in swap_columns))
        .count()
        .filter("count = 2")
        .drop("count")
    )
