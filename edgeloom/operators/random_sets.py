"""Randomized independent set algorithms that run in synchronous rounds.

Two selection rules are available: lowest random value among neighbors (Luby, 1986), and
degree-based marking with random conflict resolution (after Alon, Babai and Itai, 1986).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED, random_fraction, random_long
from edgeloom.operators.graph import adjacency, explode_endpoints
from edgeloom.plans.joins import edges_within, join_on_end
from edgeloom.plans.snapshots import Snapshot, snapshot, table_snapshot, union_all

log = logging.getLogger(__name__)

# Takes the remaining vertices and edges, the seed and the round; returns an independent set.
SelectionRule = Callable[[DataFrame, DataFrame, int, int], DataFrame]


class RoundCounts(NamedTuple):
    round: int
    n_selected: int
    n_vertices_left: int
    n_edges_left: int


class RandomIndependentSet(NamedTuple):
    vertices: DataFrame
    trace: list[RoundCounts]


def mark_vertices(
    vertices: DataFrame,
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    round_number: int = 1,
) -> DataFrame:
    """Mark each vertex with probability ``1 / degree``. Isolated vertices are always marked.

    ``edges`` must form a simple graph. Returns a row for every endpoint and id in ``vertices``.
    """
    random_expr = random_fraction(seed, "mark", str(round_number), "id")
    return (
        explode_endpoints(edges, keep=["1L AS degree"])
        .unionByName(vertices.selectExpr("id", "0L AS degree"))
        .groupBy("id")
        .agg(F.expr("sum(degree) AS degree"))
        .selectExpr("id", "degree", f"{random_expr} * degree < 1 AS marked")
    )


def resolve_marks(
    marked: DataFrame, edges: DataFrame, seed: int = DEFAULT_SEED, round_number: int = 1
) -> DataFrame:
    """Randomly reject one endpoint of every simple edge between two ``marked`` vertices.

    Returns each marked vertex with ``n_conflicts`` and ``survives`` (true if never rejected).
    """
    marked = snapshot(marked.select("id"))
    random_expr = random_long(seed, "coin", str(round_number), "src", "dst")
    conflicts = edges_within(edges, marked.for_join())
    return (
        explode_endpoints(conflicts, keep=[f"if({random_expr} < 0, src, dst) AS loser"])
        .unionByName(marked.frame, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("count(loser) AS n_conflicts"),
            F.expr("count_if(loser = id) = 0 AS survives"),
        )
    )


def run_independent_set_round(
    vertices: DataFrame,
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    round_number: int = 1,
) -> DataFrame:
    """Run one mark-and-resolve round. The ``selected`` set is independent but rarely maximal."""
    marks = snapshot(mark_vertices(vertices, edges, seed, round_number)).frame
    resolved = resolve_marks(marks.filter("marked"), edges, seed, round_number)
    return marks.join(resolved, "id", "left").selectExpr(
        "id", "degree", "marked", "coalesce(survives, false) AS selected"
    )


def marks_and_coins(
    vertices: DataFrame, edges: DataFrame, seed: int, round_number: int
) -> DataFrame:
    """Select the marked vertices that pass conflict resolution. Favors low-degree vertices."""
    marked = mark_vertices(vertices, edges, seed, round_number).filter("marked")
    return (
        resolve_marks(marked, edges, seed, round_number).filter("survives").select("id")
    )


def lowest_draw(
    vertices: DataFrame, edges: DataFrame, seed: int, round_number: int
) -> DataFrame:
    """Select the vertices whose random value is a local minimum, at least one per component."""
    src_rand, dst_rand = (
        random_long(seed, "draw", str(round_number), end) for end in ("src", "dst")
    )
    rejected = edges.selectExpr(
        f"if({src_rand} <= {dst_rand}, dst, src) AS id"
    ).distinct()
    return vertices.join(rejected, "id", "left_anti")


def maximal_independent_set(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    rule: SelectionRule = lowest_draw,
) -> RandomIndependentSet:
    """Repeatedly select vertices by ``rule`` and remove them and their neighbors until none remain.

    ``edges`` must form a simple graph; ``vertices`` may add isolated ids. Returns every vertex
    with a ``selected`` flag and the ``round`` that removed it, along with per-round counts.
    """
    active_edges = table_snapshot(edges)
    ids = explode_endpoints(active_edges.frame)
    remaining = snapshot(
        (ids if vertices is None else ids.union(vertices.select("id"))).distinct()
    )
    trace = [RoundCounts(0, 0, remaining.rows, active_edges.rows)]
    removed = []
    while active_edges.rows:
        round_number = len(trace)
        selected = Snapshot(
            rule(remaining.frame, active_edges.frame, seed, round_number),
            remaining.rows,
        )
        statuses = table_snapshot(
            _label_selection_status(remaining.frame, active_edges.frame, selected),
            n_selected="count_if(selected)",
            n_left="count_if(selected IS NULL)",
        )
        removed.append(
            statuses.frame.filter("selected IS NOT NULL").selectExpr(
                "*", f"{round_number} AS round"
            )
        )
        n_selected = statuses.measures["n_selected"]
        n_remaining = statuses.measures["n_left"]
        remaining = Snapshot(
            statuses.frame.filter("selected IS NULL").select("id"), n_remaining
        )
        active_edges = snapshot(edges_within(active_edges.frame, remaining.for_join()))
        trace.append(
            RoundCounts(round_number, n_selected, n_remaining, active_edges.rows)
        )
        log.info("%s", trace[-1])
    # Any remaining vertices are isolated, so one final round selects them all.
    removed.append(
        remaining.frame.selectExpr("id", "true AS selected", f"{len(trace)} AS round")
    )
    if remaining.rows:
        trace.append(RoundCounts(len(trace), remaining.rows, 0, 0))
    return RandomIndependentSet(union_all(removed), trace)


def _label_selection_status(
    vertices: DataFrame, edges: DataFrame, selected: Snapshot
) -> DataFrame:
    """Set ``selected`` to true for selected vertices, false for their neighbors, otherwise null."""
    neighbors = join_on_end(
        adjacency(edges), selected.for_join(), "neighbor", "left_semi"
    )
    return (
        neighbors.selectExpr("id", "false AS selected")
        .unionByName(selected.frame.selectExpr("id", "true AS selected"))
        .unionByName(vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.expr("max(selected) AS selected"))
    )
