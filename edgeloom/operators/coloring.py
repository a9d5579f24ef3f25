"""Greedy colouring: assign each vertex the lowest colour not used by its earlier neighbours.

Uncoloured vertices are split into slices by rank, each with its earlier neighbours (dependencies).
A slice colours every vertex with no unresolved dependency outside it, using any number of colours,
and a join then propagates those colours. Earlier neighbours have at least the vertex's own degree,
so with ``m`` edges no vertex has more than ``sqrt(2m)`` of them, and a hub never overloads a slice.

Hubs form long dependency chains, and most other vertices depend on them. Large graphs are therefore
loaded in batches by rank range, so that those passes do not shuffle the rest of the graph.
"""

from __future__ import annotations

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgeloom.functions.draws import DEFAULT_SEED, random_fraction
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import edge_triplets
from edgeloom.plans.ordering import RankedBatchQueue
from edgeloom.plans.settings import SLICE_MAX_ROWS
from edgeloom.plans.slices import (
    index_vertices,
    map_sorted_slices,
    choose_slice_count,
    build_vertex_lookup,
)
from edgeloom.plans.snapshots import SnapshotBuffer, Snapshot, snapshot, table_snapshot

log = logging.getLogger(__name__)

_UNCOLORED = -1
_MAX_RANK_RANGES = 1024
# Load the next batch once the unresolved rows drop to this fraction of the previous batch size.
_UNRESOLVED_FRACTION = 1 / 4
# Double the batch size if a batch takes fewer passes than this, and halve it if it takes more.
_PASSES_PER_ADMISSION = 3
_MAX_ADMITTED_FRACTION = 1 / 4


def color_by_independent_sets(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign a 1-based ``color`` to each vertex of materialised simple edges.

    Each colour class is a maximal independent set of the vertices without a lower colour.
    High-degree vertices are coloured first to keep the number of colours low.
    """

    def build_sort_key(vertex: str, degree: str) -> str:
        rank_sql = f"{random_fraction(seed, 'color', vertex)} - {degree}"
        return f"struct({rank_sql} AS turn, {vertex} AS id)"

    degrees = snapshot(vertex_degrees(edges))
    sort_keys = (
        f"{build_sort_key('src', 'src_degree')}, {build_sort_key('dst', 'dst_degree')}"
    )
    # Each row holds a dependency on a neighbour, or the vertex itself with a forbidden colour.
    constraints = (
        edge_triplets(edges, degrees, {"degree": 0})
        .selectExpr(
            f"greatest({sort_keys}) AS vertex", f"least({sort_keys}).id AS awaited"
        )
        .union(degrees.frame.selectExpr(build_sort_key("id", "degree"), "id"))
    )
    ranked_constraints = constraints.selectExpr(
        "vertex.turn AS _rank", "vertex.id", "awaited", "0 AS taken"
    )
    # Sorting within partitions lets a rank range scan skip most pages.
    materialized = table_snapshot(ranked_constraints.sortWithinPartitions("_rank"))
    colors = _color_by_rank_range(materialized, degrees.rows)
    materialized.release()
    return colors


def _color_by_rank_range(constraints: Snapshot, n_uncolored: int) -> DataFrame:
    n_full_slices = constraints.rows // SLICE_MAX_ROWS.get(constraints.spark)
    backlog = RankedBatchQueue(
        constraints, max(1, min(n_full_slices, _MAX_RANK_RANGES))
    )
    first_batch = backlog.take()
    pending = Snapshot(
        first_batch, first_batch.count() if backlog else constraints.rows
    )
    colored = SnapshotBuffer()
    batch_size = pending.rows
    n_passes = 0
    while True:
        # A dependency chain advances about one slice per pass, so use as few slices as possible.
        n_slices = choose_slice_count(pending, rows_before=0)
        slice_colors = map_sorted_slices(
            pending.frame,
            n_slices,
            ["_rank", "id"],
            _color_slice,
            "id bigint, color int",
        )
        colored.add(newly_colored := snapshot(slice_colors))
        log.info(
            "%d open rows in %d slices: %d coloured",
            pending.rows,
            n_slices,
            newly_colored.rows,
        )
        if not (n_uncolored := n_uncolored - newly_colored.rows):
            pending.release()
            return colored.whole().frame
        remaining = _get_uncolored_rows(pending, newly_colored, n_slices)
        n_passes = n_passes + 1
        pending.release()
        pending = remaining
        if backlog and remaining.rows <= _UNRESOLVED_FRACTION * batch_size:
            if n_passes != _PASSES_PER_ADMISSION:
                batch_size *= 2 if n_passes < _PASSES_PER_ADMISSION else 0.5
            batch_size = math.ceil(
                min(batch_size, _MAX_ADMITTED_FRACTION * constraints.rows)
            )
            next_batch = _propagate_colors(backlog.take(batch_size), colored.whole())
            pending = table_snapshot(remaining.frame.unionByName(next_batch))
            n_passes = 0
            remaining.release()


def _get_uncolored_rows(
    pending: Snapshot, colored: Snapshot, n_slices: int
) -> Snapshot:
    """Return the rows of vertices still uncoloured after a pass. A single slice leaves none."""
    if n_slices == 1:
        return Snapshot(pending.frame.limit(0), 0)
    uncolored = pending.frame.join(colored.for_join(), "id", "left_anti")
    return table_snapshot(_propagate_colors(uncolored, colored).distinct())


def _propagate_colors(pending: DataFrame, colored: Snapshot) -> DataFrame:
    """Replace each dependency on a ``colored`` vertex with a forbidden colour."""
    neighbor_colors = colored.for_join().withColumnRenamed("id", "awaited")
    return pending.join(neighbor_colors, "awaited", "left").selectExpr(
        "_rank",
        "id",
        "if(color IS NULL, awaited, id) AS awaited",
        "nvl(color, taken) AS taken",
    )


def _color_slice(table: pa.Table) -> pa.Table:
    # Vertices local to this slice are indexed first, in rank order.
    vertices, dependencies, n_vertices = index_vertices(table, ("id", "awaited"))
    n_local = vertices[-1] + 1
    is_dependency = vertices != dependencies
    get_neighbors = build_vertex_lookup(
        vertices[is_dependency], dependencies[is_dependency], n_local
    )
    get_forbidden = build_vertex_lookup(
        vertices[~is_dependency], table["taken"].to_numpy()[~is_dependency], n_local
    )
    colors = [_UNCOLORED] * n_vertices
    for vertex in range(n_local):
        forbidden = {
            *get_forbidden(vertex),
            *(colors[neighbor] for neighbor in get_neighbors(vertex)),
        }
        if _UNCOLORED not in forbidden:
            colors[vertex] = next(
                color for color in itertools.count(1) if color not in forbidden
            )
    local_colors = np.array(colors[:n_local], np.int32)
    ids = table["id"].take(np.searchsorted(vertices, np.arange(n_local)))
    return pa.table({"id": ids, "color": local_colors}).filter(
        local_colors != _UNCOLORED
    )
