"""Hub-first selection: repeatedly remove the vertex of highest remaining degree and its neighbours.

Degrees only decrease, and only a selection within two hops can lower a vertex's degree. A vertex
can therefore be selected out of order once no vertex that could precede it lies within two hops,
and the result equals that of the sequential algorithm.

The adjacency list is partitioned into slices by descending degree. A vertex is owned by the slice
of the best-ranked vertex in its closed neighbourhood (itself and its neighbours); a slice selects a
hub only if it owns the hub's whole neighbourhood. *Supernodes*, whose edges would overload a slice,
are processed first and are never sliced. They are resolved against each other using only their own
edges, and the graph is pruned once for all of them.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import adjacency, edge_triplets, graph_vertices
from edgeloom.plans.joins import join_on_end
from edgeloom.plans.ordering import ranked, with_running_totals
from edgeloom.plans.peeling import Peeling, PeelingRule
from edgeloom.plans.settings import SLICE_MAX_ROWS, SLICE_MIN_ROWS
from edgeloom.plans.slices import index_vertices, map_sorted_slices, build_vertex_lookup
from edgeloom.plans.snapshots import SnapshotBuffer, Snapshot, snapshot, table_snapshot
from edgeloom.plans.sweeps import FREE, USED, WAITING, init_vertex_states
from edgeloom.plans.tallies import count_rows_by_group

# One row per removed vertex: the hub it was removed with, and that hub's degree when selected.
_STAR_SCHEMA = "id bigint, hub bigint, degree bigint"
# A vertex whose degree exceeds the edge count divided by this is a supernode, even if it would
# fit into a slice.
_SUPERNODE_DIVISOR = 16


def max_degree_independent_set(
    edges: DataFrame, include_isolated: bool = False
) -> DataFrame:
    """Return the hubs selected from simple edges, with their ``degree`` at selection time.

    Ties go to the smallest id. Vertices that lose all their edges are omitted unless
    ``include_isolated`` is set, which adds them with degree 0 and makes the set maximal.
    """
    edge_snapshot = table_snapshot(edges)
    removed = Peeling(edge_snapshot, _HUB_PEELING_RULE).finish()
    hubs = removed.frame.filter("id = hub").select("id", "degree")
    if not include_isolated:
        return hubs
    isolated = graph_vertices(edge_snapshot.frame).join(
        removed.for_join(), "id", "left_anti"
    )
    return hubs.unionByName(isolated.selectExpr("id", "0L AS degree"))


def hub_first_trace(edges: DataFrame) -> DataFrame:
    """Return the remaining graph size as one hub is removed per ``round``; round 0 is the input."""
    edge_snapshot = table_snapshot(edges)
    # Sequential selection orders hubs by descending degree, then id. Null (round 0) sorts first.
    round_key_type = "struct<lateness bigint, hub bigint>"
    initial_round_key = f"cast(NULL AS {round_key_type}) AS turn"
    stars = Peeling(edge_snapshot, _HUB_PEELING_RULE).finish().frame
    removed_vertices = stars.selectExpr(
        "id", f"cast(struct(-degree, hub) AS {round_key_type}) AS turn"
    )
    removed_edges = (
        edge_triplets(edge_snapshot.frame, removed_vertices, {"turn": None})
        .selectExpr("least(src_turn, dst_turn) AS turn")
        .filter("turn IS NOT NULL")
    )
    round_counts = count_rows_by_group(
        ["turn"],
        groups=edges.sparkSession.range(1).selectExpr(initial_round_key),
        n_at_start=graph_vertices(edge_snapshot.frame).selectExpr(initial_round_key),
        n_removed=removed_vertices,
        n_lost=removed_edges,
    )
    totals = {
        "round": "int(turn IS NOT NULL)",
        "n_vertices_left": "n_at_start - n_removed",
        "n_gone": "n_lost",
    }
    return with_running_totals(round_counts, ["turn"], totals).frame.selectExpr(
        "round",
        "n_removed",
        "n_vertices_left",
        f"{edge_snapshot.rows} - n_gone AS n_edges_left",
    )


def _find_safe_stars(edges: Snapshot, n_slices: int, _keys: Sequence[str]) -> DataFrame:
    min_rows = SLICE_MIN_ROWS.get(edges.spark)
    max_rows = SLICE_MAX_ROWS.get(edges.spark)
    supernode_filter = (
        f"degree > {min(max_rows, max(edges.rows, min_rows) // _SUPERNODE_DIVISOR)}"
    )
    vertices = snapshot(
        _rank_by_degree(vertex_degrees(edges.frame)),
        n_giants=f"count_if({supernode_filter})",
        end="max(_rank)",
    )
    if n_supernodes := vertices.measures["n_giants"]:
        supernodes = Snapshot(vertices.frame.filter(supernode_filter), n_supernodes)
        return _peel_supernode_stars(
            adjacency(edges.frame), supernodes, supernode_filter
        )
    adjacency_df = adjacency(edges.frame).join(vertices.for_join(), "id").drop("degree")
    owner_markers = _homes(adjacency_df, vertices.frame).selectExpr(
        "*", "id AS neighbor"
    )
    scan_slice = functools.partial(_select_hubs, last_rank=vertices.measures["end"])
    return map_sorted_slices(
        adjacency_df.unionByName(owner_markers),
        n_slices,
        ["_rank"],
        scan_slice,
        _STAR_SCHEMA,
    )


def _rank_by_degree(vertices: DataFrame) -> DataFrame:
    return ranked(vertices, [F.desc("degree"), "id"])


def _homes(adjacency_df: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return each vertex's owner rank: the minimum hub rank in its closed neighbourhood."""
    candidate_ranks = adjacency_df.selectExpr("neighbor AS id", "_rank").union(
        hubs.select("id", "_rank")
    )
    return candidate_ranks.groupBy("id").agg(F.expr("min(_rank) AS _rank"))


def _peel_supernode_stars(
    adjacency_df: DataFrame, supernodes: Snapshot, supernode_filter: str
) -> DataFrame:
    """Remove supernodes and their neighbours until no vertex satisfies ``supernode_filter``."""
    selected_stars = SnapshotBuffer()
    while supernodes.rows:
        stars = snapshot(
            _find_safe_supernode_stars(adjacency_df, supernodes),
            n_hubs="count_if(id = hub)",
        )
        selected_stars.add(stars)
        if stars.measures["n_hubs"] == supernodes.rows:
            break
        adjacency_df = adjacency_df.join(supernodes.for_join(), "id", "left_semi")
        for endpoint in ("id", "neighbor"):
            adjacency_df = join_on_end(
                adjacency_df, stars.for_join(), endpoint, "left_anti"
            )
        adjacency_df = snapshot(adjacency_df).frame
        degrees = adjacency_df.groupBy("id").agg(F.expr("count(1) AS degree"))
        supernodes = snapshot(_rank_by_degree(degrees.filter(supernode_filter)))
    return selected_stars.whole().frame


def _find_safe_supernode_stars(
    adjacency_df: DataFrame, supernodes: Snapshot
) -> DataFrame:
    """Find the stars of supernodes that own their whole closed neighbourhood, using only joins."""
    owner_ranks = snapshot(
        _homes(adjacency_df.join(supernodes.for_join(), "id"), supernodes.frame)
    ).frame
    safe_supernodes = (
        owner_ranks.groupBy("_rank")
        .count()
        .join(supernodes.for_join(), "_rank")
        .filter("count > degree")
    )
    hubs = Snapshot(
        safe_supernodes.selectExpr("_rank", "id AS hub", "degree"), supernodes.rows
    )
    return owner_ranks.join(hubs.for_join(), "_rank").drop("_rank")


def _select_hubs(table: pa.Table, last_rank: int) -> pa.Table:
    src_idx, dst_idx, n_vertices = index_vertices(table, ("id", "neighbor"))
    state = init_vertex_states(src_idx, dst_idx, n_vertices, alone=False)
    is_edge = src_idx != dst_idx
    get_neighbors = build_vertex_lookup(src_idx[is_edge], dst_idx[is_edge], n_vertices)
    ids = np.empty(n_vertices, np.int64)
    ids[src_idx], ids[dst_idx] = table["id"].to_numpy(), table["neighbor"].to_numpy()
    degrees = np.bincount(src_idx[is_edge], minlength=n_vertices)
    hubs = np.flatnonzero(degrees)
    hubs = hubs[np.lexsort((ids[hubs], -degrees[hubs]))]
    candidate_columns = [
        memoryview(column) for column in (-degrees[hubs], ids[hubs], hubs)
    ]
    # A vertex requeued past the slice's last candidate may be outranked by one in a later slice.
    is_final_slice = table["_rank"][-1].as_py() == last_rank
    assigned_hub = np.full(n_vertices, -1, np.int32)
    requeued = []
    for negated_degree, hub_id, hub in _merge_with_heap(
        zip(*candidate_columns), requeued, is_final_slice
    ):
        if state[hub] == USED:
            continue
        active_neighbors = [
            neighbor for neighbor in get_neighbors(hub) if state[neighbor] != USED
        ]
        if len(active_neighbors) == -negated_degree:
            star = [hub, *active_neighbors]
            is_safe = all(state[vertex] == FREE for vertex in star)
            for vertex in star:
                state[vertex] = USED if is_safe else WAITING
            if is_safe:
                assigned_hub[star], degrees[hub] = hub, len(active_neighbors)
        elif active_neighbors:
            heapq.heappush(requeued, (-len(active_neighbors), hub_id, hub))
    hubs = assigned_hub[assigned_hub >= 0]
    return pa.table(
        {"id": ids[assigned_hub >= 0], "hub": ids[hubs], "degree": degrees[hubs]}
    )


def _merge_with_heap(
    entries: Iterable[tuple], heap: list[tuple], drain_heap: bool
) -> Iterator[tuple]:
    """Merge sorted ``entries`` with a heap that may grow during iteration.

    Stops after the last of ``entries`` unless ``drain_heap`` is set.
    """
    for entry in entries:
        while heap and heap[0] < entry:
            yield heapq.heappop(heap)
        yield entry
    while heap and drain_heap:
        yield heapq.heappop(heap)


_HUB_PEELING_RULE = PeelingRule(
    _find_safe_stars, uses=("id",), one_slice_suffices=False
)
