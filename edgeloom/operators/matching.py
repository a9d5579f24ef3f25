"""Greedy maximal matchings, which are at least half the maximum size for any edge order."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED, random_fraction, random_long
from edgeloom.operators.degrees import with_degrees
from edgeloom.operators.graph import (
    adjacency,
    canonicalize_edges,
    explode_endpoints,
    edge_triplets,
    with_source_weight,
)
from edgeloom.plans.ordering import SortOrder, ranked
from edgeloom.plans.snapshots import Snapshot
from edgeloom.plans.sweeps import MATCHING_SWEEP, sweep

_TIE_MASK = (1 << 20) - 1


class CoarseGraph(NamedTuple):
    edges: DataFrame
    id_map: DataFrame


def rank_candidates(edges: DataFrame, order_by: SortOrder = ()) -> DataFrame:
    """Drop self-loops and rank the edges by ``order_by``, then by ``src`` and ``dst``."""
    return ranked(edges.filter("src != dst"), [*order_by, "src", "dst"])


def materialize_matching(
    edges: DataFrame,
    order_by: SortOrder = (),
    keys: Sequence[str] = (),
    drop: Sequence[str] = (),
) -> Snapshot:
    """Return ``resolve_matching`` as a snapshot. Columns in ``drop`` are used only for sorting."""
    return sweep(rank_candidates(edges, order_by).drop(*drop), MATCHING_SWEEP, keys)


def materialize_random_matching(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
    tier: str = "0",
) -> Snapshot:
    """Return ``random_matching`` as a snapshot.

    ``tier`` is an integer SQL expression; edges in lower tiers are processed first.
    """
    random_expr = random_fraction(seed, "edge", "src", "dst")
    return _match_by_random_rank(edges, f"2D * ({tier}) + {random_expr}", keys)


def materialize_random_source_matching(
    edges: DataFrame, seed: int, keys: Sequence[str], redraw_per: Sequence[str] = ()
) -> Snapshot:
    """Match canonical edges source by source, with sources and their edges both in random order.

    The source's random value fills the high bits of the rank. The low bits break ties, which lets
    a high-degree source span many slices.
    """
    source_rank = random_long(seed, "weight", *redraw_per, "src")
    tiebreaker = random_long(seed, "tie", "dst")
    return _match_by_random_rank(
        edges, f"({source_rank} & ~{_TIE_MASK}) | ({tiebreaker} & {_TIE_MASK})", keys
    )


def _match_by_random_rank(edges: DataFrame, rank: str, keys: Sequence[str]) -> Snapshot:
    """Match edges using a random value directly as the rank, which avoids a global sort.

    Sorting within partitions lets the scan for a rank range skip most pages.
    """
    ranked_edges = edges.filter("src != dst").selectExpr("*", f"{rank} AS _rank")
    rule = dataclasses.replace(MATCHING_SWEEP, rank=rank)
    return sweep(ranked_edges.sortWithinPartitions("_rank"), rule, keys)


def resolve_matching(
    edges: DataFrame, order_by: SortOrder = (), keys: Sequence[str] = ()
) -> DataFrame:
    """Greedily select edges in order, skipping any that share a vertex with a selected edge.

    Ties in ``order_by`` go to the smaller ``(src, dst)``. Self-loops are ignored, and only the
    first of any duplicate edges can be selected. All input columns are preserved.
    """
    return materialize_matching(edges, order_by, keys).frame


def best_score_matching(candidates: DataFrame) -> DataFrame:
    """Match raw candidate pairs in descending order of their maximum ``score``, nulls last."""
    scored = canonicalize_edges(candidates, keep=["score"])
    max_scores = scored.groupBy("src", "dst").agg(F.expr("max(score) AS score"))
    return resolve_matching(max_scores, [F.desc_nulls_last("score")])


def greedy_matching(
    edges: DataFrame,
    weights: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Match canonical edges by ascending weight of ``src``, using random weights by default."""
    weighted = with_source_weight(edges, weights, seed)
    return materialize_matching(
        weighted, ["src_weight"], keys, drop=["src_weight"]
    ).frame


def random_matching(
    edges: DataFrame, seed: int = DEFAULT_SEED, keys: Sequence[str] = ()
) -> DataFrame:
    """Match simple edges in a random order, which needs few passes on any graph."""
    return materialize_random_matching(edges, seed, keys).frame


def low_degree_first_matching(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Match materialized simple edges, starting with the lowest-degree vertices."""
    order_by = [
        F.expr("least(src_degree, dst_degree)"),
        F.expr("greatest(src_degree, dst_degree)"),
    ]
    triplets = with_degrees(edges, keys)
    return materialize_matching(
        triplets, order_by, keys, drop=["src_degree", "dst_degree"]
    ).frame


def with_mates(
    edges: DataFrame, matching: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each vertex of ``edges`` with its ``mate`` in ``matching``, or null if unmatched."""
    return (
        explode_endpoints(edges, keys)
        .unionByName(adjacency(matching, keys, other="mate"), allowMissingColumns=True)
        .groupBy(*keys, "id")
        .agg(F.expr("max(mate) AS mate"))
    )


def matched_pairs(vertices: DataFrame) -> DataFrame:
    """Convert ``(id, mate)`` rows into one ``(src, dst)`` edge per matched pair."""
    return vertices.filter("id < mate").selectExpr("id AS src", "mate AS dst")


def coarsen(edges: DataFrame, matching: DataFrame) -> CoarseGraph:
    """Contract every matched edge into its endpoint with the smaller id.

    Returns the edges between distinct new ids, with ``n_edges`` counting the original edges merged
    into each, and a mapping from every original ``id`` to its ``new_id``.
    """
    merged_ids = matching.selectExpr("dst AS id", "src AS new_id")
    triplets = edge_triplets(edges, merged_ids, {"new_id": None})
    coarse_edges = (
        canonicalize_edges(
            triplets, "coalesce(src_new_id, src)", "coalesce(dst_new_id, dst)"
        )
        .filter("src < dst")
        .groupBy("src", "dst")
        .agg(F.expr("count(1) AS n_edges"))
    )
    id_map = with_mates(edges, matching).selectExpr("id", "least(id, mate) AS new_id")
    return CoarseGraph(coarse_edges, id_map)
