"""Neighborhood queries for the stored vertex sets in the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import neighborhoods
from edgeloom.operators.degrees import max_degree_vertex
from edgeloom.plans.workspace import new_checkpoint_path
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    read_friend_graph,
    read_friend_edges,
    materialize_friend_graph,
    vertex_sets,
)


def vertex_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-degree vertex and all its neighbors."""
    edges = read_friend_edges(spark, data_dir)
    return neighborhoods.vertex_neighborhood(edges, max_degree_vertex(edges))


VERTEX_NEIGHBORHOOD_SQL = f"""{VIEWS_SQL}
SELECT DISTINCT id AS center, unnest([id, other]) AS id
FROM ends SEMI JOIN (FROM end_counts ORDER BY degree DESC, id LIMIT 1) USING (id)"""


def edges_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vertex set, return the edges whose lower-ID endpoint is a member."""
    edges = read_friend_edges(spark, data_dir)
    return neighborhoods.edges_from_sources(edges, vertex_sets(spark, data_dir))


EDGES_FROM_SOURCES_SQL = (
    f"{VIEWS_SQL} SELECT set_id, src, dst FROM edges JOIN members ON id = src"
)


def boundary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vertex set, return the edges where only the lower-ID endpoint is a member."""
    return neighborhoods.boundary_edges(
        read_friend_edges(spark, data_dir), vertex_sets(spark, data_dir)
    )


BOUNDARY_EDGES_SQL = f"""{VIEWS_SQL}
SELECT a.set_id, src, dst
FROM edges JOIN members a ON a.id = src ANTI JOIN members b ON b.set_id = a.set_id AND b.id = dst"""


def closed_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vertex set, return its members and their neighbors."""
    edges = read_friend_graph(spark, data_dir)
    return neighborhoods.closed_neighborhood(edges, vertex_sets(spark, data_dir))


_COVERED_SQL = """
covered AS (
    SELECT set_id, id, bool_or(is_member) AS is_member
    FROM (
        SELECT set_id, id, true AS is_member FROM members
        UNION ALL SELECT set_id, other, false FROM members JOIN spokes USING (id))
    GROUP BY ALL)"""

CLOSED_NEIGHBORHOOD_SQL = f"{VIEWS_SQL}, {_COVERED_SQL} FROM covered"


def remove_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each vertex set, return the vertices left after removing it, with their new degrees.

    Writes the remaining edges to the ``surviving_edges`` table.
    """
    subgraph = neighborhoods.remove_vertices(
        read_friend_edges(spark, data_dir), vertex_sets(spark, data_dir)
    )
    subgraph.edges.write.parquet(
        f"{output_dir or new_checkpoint_path(spark, 'removal')}/surviving_edges"
    )
    return subgraph.vertices


REMOVE_VERTICES_SQL = f"""{VIEWS_SQL}
SELECT s.set_id, e.id, count(*) FILTER (b.id IS NULL) AS degree
FROM (set_ids s JOIN ends e ON true)
    ANTI JOIN members a ON a.set_id = s.set_id AND a.id = e.id
    LEFT JOIN members b ON b.set_id = s.set_id AND b.id = e.other
GROUP BY ALL"""


def residual_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vertex set, return the edges left after removing its closed neighborhood."""
    edges = materialize_friend_graph(spark, data_dir)
    return neighborhoods.residual_graph(edges, vertex_sets(spark, data_dir))


RESIDUAL_GRAPH_SQL = f"""{VIEWS_SQL}, {_COVERED_SQL}
SELECT s.set_id, src, dst
FROM (set_ids s JOIN simple ON true)
    ANTI JOIN covered a ON a.set_id = s.set_id AND a.id = src
    ANTI JOIN covered b ON b.set_id = s.set_id AND b.id = dst"""
