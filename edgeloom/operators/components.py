"""Connected components by iterative graph contraction over slices of edges.

Each pass contracts every component of a slice to a random representative vertex, then links the
representatives of vertices that appear in multiple slices. The next pass contracts that graph. Even
a long path shrinks by a constant factor per pass, so the diameter does not drive the pass count.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import vertex_degrees
from edgeloom.plans.slices import (
    extend_schema,
    index_vertices,
    map_sorted_slices,
    choose_slice_count,
    build_vertex_table,
)
from edgeloom.plans.snapshots import Snapshot, snapshot, table_snapshot

# An odd multiplier near 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges: Snapshot, keys: Sequence[str] = ()) -> DataFrame:
    """Label each vertex with its ``component``, identified by the id of a representative vertex.

    ``side`` is 0 or 1, and is a proper two-colouring of every bipartite component.
    """
    # On a link, side is a parity: 1 connects opposite sides and 0 connects the same side.
    links = Snapshot(
        edges.frame.selectExpr(*keys, "src", "dst", "1L AS side"), edges.rows
    )
    schema = extend_schema(
        links.frame, keys, "id bigint, component bigint, side bigint, draw bigint"
    )
    levels: list[Snapshot] = []
    while True:
        label_slice = functools.partial(_label_slice, keys=keys, level=len(levels))
        local_labels = snapshot(
            map_sorted_slices(
                links.frame,
                choose_slice_count(links),
                [*keys, "src", "dst"],
                label_slice,
                schema,
            )
        )
        levels.append(
            representatives := snapshot(
                _choose_representatives(local_labels.frame, keys)
            )
        )
        if (
            representatives.rows == local_labels.rows
            or not (
                links := snapshot(
                    _link_representatives(local_labels, representatives, keys)
                )
            ).rows
        ):
            break
    labels = levels.pop()
    while levels:
        labels = snapshot(_propagate_labels(levels.pop().frame, labels, keys))
    return labels.frame


def component_sizes(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``n_vertices`` and ``n_edges`` per component of simple edges, keyed by smallest id."""
    materialized = table_snapshot(edges)
    return (
        connected_components(materialized, keys)
        .join(vertex_degrees(materialized.frame, keys), [*keys, "id"])
        .groupBy(*keys, F.expr("component AS label"))
        .agg(
            F.expr("min(id) AS component"),
            F.expr("count(1) AS n_vertices"),
            F.expr("sum(degree) div 2 AS n_edges"),
        )
        .drop("label")
    )


def _choose_representatives(local_labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each vertex's label with the lowest hash (``draw``) across slices."""
    min_labels = local_labels.groupBy(*keys, "id").agg(
        F.expr("min(struct(draw, component, side)) AS first")
    )
    return min_labels.select(*keys, "id", "first.component", "first.side")


def _link_representatives(
    local_labels: Snapshot, representatives: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Link each vertex's selected representative to its representatives in other slices."""
    sources = representatives.for_join().selectExpr(
        *keys, "id", "component AS src", "side AS src_side"
    )
    return (
        local_labels.frame.join(sources, [*keys, "id"])
        .filter("component != src")
        .selectExpr(*keys, "src", "component AS dst", "side ^ src_side AS side")
        .distinct()
    )


def _propagate_labels(
    labels: DataFrame, coarse_labels: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Replace each representative with its label from the next contraction level, if any."""
    parent_labels = coarse_labels.for_join().selectExpr(
        *keys, "id AS component", "component AS top", "side AS top_side"
    )
    return labels.join(parent_labels, [*keys, "component"], "left").selectExpr(
        *keys,
        "id",
        "coalesce(top, component) AS component",
        "side ^ coalesce(top_side, 0) AS side",
    )


def _hash_ids(ids: np.ndarray, level: int) -> np.ndarray:
    """Return a collision-free hash of each id, consistent across all slices of a pass."""
    hashes = ids.view(np.uint64) + np.uint64(level)
    for _ in range(3):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _label_slice(table: pa.Table, keys: Sequence[str], level: int) -> pa.Table:
    """Label a slice's components by vectorised hooking to lower-indexed roots and pointer jumping."""
    src, dst, n_vertices = index_vertices(table, ("src", "dst"), keys)
    vertices = build_vertex_table(table, src, dst, n_vertices, keys)
    hashes = _hash_ids(vertices["id"].to_numpy(), level)
    order = np.argsort(hashes)
    vertices = vertices.take(order)
    hashes = hashes[order]
    new_indices = np.argsort(order)
    src = new_indices[src]
    dst = new_indices[dst]
    side = table["side"].to_numpy()
    # A pointer is twice the parent's index, plus one if the parent is on the opposite side.
    pointer = 2 * np.arange(n_vertices)
    while (roots_differ := pointer[src] >> 1 != pointer[dst] >> 1).any():
        src = src[roots_differ]
        dst = dst[roots_differ]
        side = side[roots_differ]
        low = np.minimum(pointer[src], pointer[dst])
        high = np.maximum(pointer[src], pointer[dst])
        np.minimum.at(pointer, high >> 1, low ^ (high & 1) ^ side)
        while not np.array_equal(
            next_pointer := pointer[pointer >> 1] ^ (pointer & 1), pointer
        ):
            pointer = next_pointer
    roots = pointer >> 1
    labels = [vertices["id"].take(roots), pointer & 1, hashes[roots]]
    return pa.table(
        [*vertices.columns, *labels], [*keys, "id", "component", "side", "draw"]
    )
