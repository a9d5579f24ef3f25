"""Neighborhood, boundary and vertex removal operators for vertex sets.

All sets in a table are processed by the same joins. Since a vertex may belong to several sets,
edges are joined to the members and replicated only where the result requires it.
Neighbor aggregation encodes set membership as a bitmask and rebalances the neighbors before
aggregating; otherwise the task that processes a hub would hold all of them in memory. Edge
removal uses a per-edge bitmask to track the sets for which the edge remains.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import adjacency
from edgeloom.plans.joins import GroupKeys, edges_avoiding, join_on_end
from edgeloom.plans.settings import shuffle_partitions
from edgeloom.plans.snapshots import Snapshot, lookup, snapshot


class VertexSets:
    """Vertex sets defined by an ``id`` column and a ``group_col`` that identifies the set.

    Without ``group_col``, all rows form one set. Null and duplicate members are dropped. If the
    edges passed to an operator also have ``group_col``, each set applies only to its own edges.
    """

    def __init__(self, df: DataFrame, group_col: str | None = None):
        self.rows = df
        self.keys = [group_col] if group_col else []

    @functools.cached_property
    def members(self) -> DataFrame:
        return self.rows.filter("id IS NOT NULL").select(*self.keys, "id").distinct()

    @functools.cached_property
    def lookup(self) -> DataFrame:
        return lookup(self.members)

    @functools.cached_property
    def _owners(self) -> GroupKeys:
        return GroupKeys(self.rows, *self.keys)

    def holding(self, df: DataFrame, vertex_col: str) -> DataFrame:
        """Return each row once per set that contains the vertex in ``vertex_col``."""
        shared_keys = [key for key in self.keys if key in df.columns]
        return join_on_end(df, self.lookup, vertex_col, "inner", shared_keys)

    def give_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row per set, including empty sets, unless already keyed by set."""
        return self._owners.give_each(df) if self._all_apply_to(df) else df

    def edges_avoiding(self, edges: DataFrame, vertices: DataFrame) -> DataFrame:
        """For each set, return the edges with neither endpoint in that set's ``vertices``."""
        vertices = vertices.select(*self.keys, "id").dropna()
        if self._all_apply_to(edges):
            return self._owners.edges_avoiding(
                edges, lookup(self._owners.masks(vertices))
            )
        return edges_avoiding(edges, lookup(vertices), self.keys)

    def masks(self, edges: DataFrame) -> Snapshot:
        """Encode each member's sets in ``_bits``, 64 per ``_word`` if they share ``edges``."""
        if not self._all_apply_to(edges):
            return snapshot(self.members.selectExpr("*", "0L AS _word", "1L AS _bits"))
        return snapshot(self._owners.masks(self.rows.filter("id IS NOT NULL")))

    def unmask(self, df: DataFrame) -> DataFrame:
        """Explode each bitmask into one row per set, with the set's bit position in ``_bit``."""
        if self._all_apply_to(df):
            return self._owners.from_bits(df)
        return df.selectExpr("*", "0 AS _bit")

    def _all_apply_to(self, df: DataFrame) -> bool:
        return not set(self.keys) <= set(df.columns)


class Subgraph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def vertex_neighborhood(edges: DataFrame, centers: DataFrame) -> DataFrame:
    """For each ``center``, return the distinct endpoints of its edges, including itself."""
    incident = VertexSets(centers).holding(adjacency(edges), "id")
    return incident.selectExpr(
        "id AS center", "explode(array(id, neighbor)) AS id"
    ).distinct()


def edges_from_sources(edges: DataFrame, sets: VertexSets) -> DataFrame:
    """For each set, return the canonical edges whose ``src`` is a member."""
    return sets.holding(edges, "src").select(*sets.keys, "src", "dst")


def boundary_edges(edges: DataFrame, sets: VertexSets) -> DataFrame:
    """For each set, return the canonical edges where ``src`` is a member and ``dst`` is not."""
    outgoing = join_on_end(
        sets.holding(edges, "src"), sets.lookup, "dst", "left_anti", sets.keys
    )
    return outgoing.select(*sets.keys, "src", "dst")


def inner_edges(edges: DataFrame, sets: VertexSets) -> DataFrame:
    """For each set, return the edges of the subgraph induced by its members."""
    return sets.holding(sets.holding(edges, "src"), "dst").select(
        *sets.keys, "src", "dst"
    )


def closed_neighborhood(edges: DataFrame, sets: VertexSets) -> DataFrame:
    """For each set, return its members and their neighbors, with an ``is_member`` flag."""
    adjacency_df = adjacency(edges)
    masks = sets.masks(adjacency_df)
    neighborhood = (
        _propagate_masks_to_neighbors(adjacency_df, masks)
        .selectExpr("*", "0L AS own_bits")
        .unionByName(masks.frame.selectExpr("*", "_bits AS own_bits"))
        .groupBy("id", "_word")
        .agg(F.expr("bit_or(_bits) AS _bits"), F.expr("bit_or(own_bits) AS own_bits"))
    )
    is_member_expr = "getbit(own_bits, _bit) = 1 AS is_member"
    return sets.unmask(neighborhood).selectExpr(*sets.keys, "id", is_member_expr)


def remove_vertices(
    edges: DataFrame, sets: VertexSets, vertices: DataFrame | None = None
) -> Subgraph:
    """For each set, remove its members and keep all other vertices with an updated ``degree``.

    ``vertices`` supplies additional ids, which may be isolated vertices.
    """
    shared_keys = [key for key in sets.keys if key in edges.columns]
    degrees = vertex_degrees(edges, shared_keys)
    if vertices is not None:
        degrees = degrees.unionByName(
            vertices.selectExpr(*shared_keys, "id", "0L AS degree")
        )
    # Subtracting removed edges shuffles far fewer rows than recomputing degrees for every set.
    neighbors = _propagate_masks_to_neighbors(
        adjacency(edges, shared_keys), sets.masks(edges), shared_keys
    )
    removed_counts = sets.unmask(
        neighbors.groupBy(*shared_keys, "id", "_word", "_bits").count()
    )
    remaining_vertices = (
        sets.give_each(degrees)
        .unionByName(removed_counts.selectExpr(*sets.keys, "id", "-count AS degree"))
        .unionByName(sets.members, allowMissingColumns=True)
        # Hub counts are already aggregated, so a map-side combine here would only cost memory.
        .repartition(shuffle_partitions(edges.sparkSession), *sets.keys, "id")
        .groupBy(*sets.keys, "id")
        .agg(
            F.expr("sum(degree) AS degree"), F.expr("any(degree IS NULL) AS is_member")
        )
        .filter("NOT is_member")
        .drop("is_member")
    )
    remaining_edges = sets.edges_avoiding(edges, sets.members)
    return Subgraph(
        remaining_vertices, remaining_edges.select(*sets.keys, "src", "dst")
    )


def residual_graph(edges: DataFrame, sets: VertexSets) -> DataFrame:
    """For each set, return the edges left after removing its members and their neighbors."""
    remaining_edges = sets.edges_avoiding(edges, closed_neighborhood(edges, sets))
    return remaining_edges.select(*sets.keys, "src", "dst")


def _propagate_masks_to_neighbors(
    adjacency_df: DataFrame, masks: Snapshot, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each ``id`` to every adjacent member's bitmask, rebalancing to bound partition size."""
    joined = join_on_end(adjacency_df, masks.for_join(), "neighbor", "inner", keys)
    return joined.select(*keys, "id", "_word", "_bits").hint("rebalance", "id")
