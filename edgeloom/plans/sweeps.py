"""Parallel greedy sweeps that give exactly the same result as a sequential pass in rank order.

Unresolved edges are range-partitioned by rank into slices. A vertex is *owned* by the slice that
contains its first unresolved edge, so no earlier slice can use it. Each slice accepts the edges
that depend only on vertices it owns and defers the rest, along with any later edges on the same
vertices. Every pass resolves the entire first slice and every edge that ranks first at both
endpoints. The number of passes is therefore bounded by the longest chain of dependent edges, and
is far below that bound when chains are long.

Slices partition edges rather than vertices, so a high-degree vertex can span many slices.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.ordering import RankedBatchQueue
from edgeloom.plans.peeling import Peeling, PeelingRule
from edgeloom.plans.settings import SLICE_MAX_ROWS, SLICE_MIN_ROWS
from edgeloom.plans.slices import index_vertices, map_sorted_slices
from edgeloom.plans.snapshots import Snapshot, lookup, snapshot, table_snapshot

FREE, WAITING, USED = range(3)

_DEFAULT_BATCH_COUNT = 8
# Spark picks range boundaries from a bounded sample, too small to balance more slices than this.
_MAX_SLICES_PER_BATCH = 50_000
_ROWS_PER_STEP = 4096

SweepStep = Callable[[list[int], list[int], bytearray], list[int]]


def sweep(
    ranked_edges: DataFrame, rule: PeelingRule, keys: Sequence[str] = ()
) -> Snapshot:
    """Materialize the edges and return the decisions of ``MATCHING_SWEEP`` or ``EXCLUSION_SWEEP``.

    Edges are ordered by the numeric ``_rank`` column, which should have few ties, then by endpoint.
    Large inputs are loaded one rank-ordered batch per pass. By the time a later batch is loaded,
    most of its edges have a used endpoint and are filtered out by a join before being sliced.
    """
    edges = table_snapshot(ranked_edges)
    decisions = start_sweep(edges, rule, keys).finish()
    edges.release()
    return decisions


def start_sweep(
    edges: Snapshot, rule: PeelingRule, keys: Sequence[str] = ()
) -> Peeling:
    """Initialize a sweep over materialized, ranked edges and load its first batch."""
    backlog = batch_by_rank(edges)
    batch = backlog.take()
    return Peeling(
        Snapshot(batch, batch.count() if backlog else edges.rows), rule, keys, backlog
    )


def batch_by_rank(
    edges: Snapshot, cuts: list[float | None] | None = None
) -> RankedBatchQueue:
    """Split edges by rank into batches that saturate all cores, adding batches to cap the size."""
    spark = edges.spark
    min_rows = spark.sparkContext.defaultParallelism * SLICE_MIN_ROWS.get(spark)
    min_batches = math.ceil(
        edges.rows / (_MAX_SLICES_PER_BATCH * SLICE_MAX_ROWS.get(spark))
    )
    return RankedBatchQueue(
        edges,
        max(1, min_batches, min(_DEFAULT_BATCH_COUNT, edges.rows // min_rows)),
        cuts,
    )


def init_vertex_states(
    src: np.ndarray, dst: np.ndarray, n_vertices: int, alone: bool
) -> bytearray:
    """Initialize the vertices this slice owns to ``FREE`` and the rest to ``WAITING``.

    A slice owns a vertex if it is the only slice or has the vertex's ownership marker, a self-loop.
    """
    states = np.full(n_vertices, FREE if alone else WAITING, np.uint8)
    states[src[src == dst]] = FREE
    return bytearray(states)


def _match_free_endpoints(
    src: list[int], dst: list[int], state: bytearray
) -> list[int]:
    """Return the indices of edges with two free endpoints, marking both as used."""
    accepted = []
    for index, (u, v) in enumerate(zip(src, dst)):
        if state[u] == USED or state[v] == USED:
            continue
        if state[u] == state[v] == FREE:
            state[u] = state[v] = USED
            accepted.append(index)
        else:
            state[u] = state[v] = WAITING
    return accepted


def _exclude_later_endpoint(
    src: list[int], dst: list[int], state: bytearray
) -> list[int]:
    """Return the indices of edges whose earlier endpoint is free, marking the later one as used."""
    accepted = []
    for index, (earlier, later) in enumerate(zip(src, dst)):
        if state[earlier] == USED or state[later] == USED:
            continue
        if state[earlier] == FREE:
            state[later] = USED
            accepted.append(index)
        else:
            state[later] = WAITING
    return accepted


def _sweep_slice(
    table: pa.Table, step: SweepStep, keys: Sequence[str], alone: bool
) -> pa.Table:
    src, dst, n_vertices = index_vertices(table, ("src", "dst"), keys)
    state = init_vertex_states(src, dst, n_vertices, alone)
    state_view = np.frombuffer(state, np.uint8)
    accepted = []
    for rows in np.array_split(
        np.flatnonzero(src != dst), len(table) // _ROWS_PER_STEP + 1
    ):
        # Only edges with at least one free endpoint and no used endpoint can change the state.
        u_state = state_view[src[rows]]
        v_state = state_view[dst[rows]]
        rows = rows[
            (np.minimum(u_state, v_state) == FREE)
            & (np.maximum(u_state, v_state) != USED)
        ]
        accepted.append(rows[step(src[rows].tolist(), dst[rows].tolist(), state)])
    return table.take(np.concatenate(accepted))


def _select_accepted_edges(
    edges: DataFrame, n_slices: int, keys: Sequence[str], step: SweepStep
) -> DataFrame:
    if n_slices > 1:
        # A marker takes the rank of its vertex's first edge, so both go to the same slice.
        ownership_markers = (
            edges.selectExpr(*keys, "explode(array(src, dst)) AS id", "_rank")
            .groupBy(*keys, "id")
            .agg(F.expr("min(_rank) AS _rank"))
            .selectExpr(*keys, "id AS src", "id AS dst", "_rank")
        )
        edges = edges.unionByName(ownership_markers, allowMissingColumns=True)
    scan = functools.partial(_sweep_slice, step=step, keys=keys, alone=n_slices == 1)
    return map_sorted_slices(
        edges, n_slices, [*keys, "_rank"], scan, sort_by=["_rank", "src", "dst"]
    )


def _select_matched_edges(
    edges: Snapshot, n_slices: int, keys: Sequence[str]
) -> DataFrame:
    return _select_accepted_edges(
        edges.frame, n_slices, keys, _match_free_endpoints
    ).drop("_rank")


def _select_excluded_vertices(
    edges: Snapshot, n_slices: int, keys: Sequence[str]
) -> DataFrame:
    accepted = _select_accepted_edges(
        edges.frame, n_slices, keys, _exclude_later_endpoint
    )
    if n_slices == 1:
        return accepted.selectExpr(*keys, "dst AS id")
    accepted = snapshot(accepted.withColumn("_slice", F.spark_partition_id())).frame
    # A selected vertex also excludes neighbours outside the slice that owns it. Each source's edges
    # are contiguous, so only the last source selected in a slice can overflow into later slices.
    last_sources = accepted.groupBy("_slice", *keys).agg(
        F.expr("max_by(src, _rank) AS src")
    )
    overflow = edges.frame.join(
        lookup(last_sources.drop("_slice")), ["src", *keys], "left_semi"
    )
    excluded = accepted.select(*keys, "dst").union(overflow.select(*keys, "dst"))
    return excluded.withColumnRenamed("dst", "id").distinct()


# Takes ranked edges without self-loops and selects the matched edges.
MATCHING_SWEEP = PeelingRule(_select_matched_edges, uses=("src", "dst"))

# Takes edges without self-loops, directed from the earlier to the later vertex and ranked by the
# earlier one, and selects the vertices excluded from the independent set.
EXCLUSION_SWEEP = PeelingRule(_select_excluded_vertices, uses=("id",))
