"""Vertex degrees and degree-based graph statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import deduplicate_edges, explode_endpoints, edge_triplets


def vertex_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each vertex's degree. Duplicate edges each count, and a self-loop counts twice."""
    return (
        explode_endpoints(edges, keys)
        .groupBy(*keys, "id")
        .agg(F.expr("count(1) AS degree"))
    )


def with_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree``. ``edges`` is read twice, so materialize it first."""
    return edge_triplets(edges, vertex_degrees(edges, keys), {"degree": 0}, keys=keys)


def degrees_and_neighbors(raw_edges: DataFrame) -> DataFrame:
    """Return each vertex's ``degree`` and ``n_neighbors`` (distinct, excluding itself)."""
    endpoints = explode_endpoints(
        deduplicate_edges(raw_edges), keep=["n_rows", "src < dst AS leads_away"]
    )
    return endpoints.groupBy("id").agg(
        F.expr("sum(n_rows) AS degree"), F.expr("count_if(leads_away) AS n_neighbors")
    )


def max_degree_vertex(edges: DataFrame) -> DataFrame:
    """Return the vertex with the highest degree, breaking ties by smallest id."""
    return vertex_degrees(edges).orderBy(F.desc("degree"), "id").limit(1)


def graph_summary(raw_edges: DataFrame) -> DataFrame:
    """Return one row of size and data quality metrics for a raw edge list, in a single scan."""
    endpoints_not_null = "src IS NOT NULL AND dst IS NOT NULL"
    pair_counts = (
        raw_edges.selectExpr(
            f"if({endpoints_not_null}, least(src, dst), NULL) AS src",
            f"if({endpoints_not_null}, greatest(src, dst), NULL) AS dst",
        )
        .groupBy("src", "dst")
        .agg(F.expr("count(1) AS n_rows"))
    )
    # Rows with a null endpoint are grouped under a null id. Every row counts once per endpoint.
    vertex_stats = (
        explode_endpoints(pair_counts, keep=["n_rows", "src = dst AS is_loop"])
        .groupBy("id")
        .agg(
            F.expr("sum(n_rows) AS degree"),
            F.expr("sum(if(is_loop, n_rows, 0)) AS loop_ends"),
            F.expr("count_if(NOT is_loop) AS n_neighbors"),
        )
    )
    return vertex_stats.selectExpr(
        "count(id) AS n_vertices",
        "coalesce(sum(degree) FILTER (WHERE id IS NOT NULL), 0) div 2 AS n_edges",
        "coalesce(max(degree) FILTER (WHERE id IS NOT NULL), 0) AS max_degree",
        "coalesce(sum(loop_ends), 0) div 2 AS n_loops",
        "coalesce(sum(n_neighbors), 0) div 2 AS n_simple_edges",
        "coalesce(sum(degree) FILTER (WHERE id IS NULL), 0) div 2 AS n_null_rows",
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the degree histogram with cumulative vertex counts and shares of all endpoints.

    Cumulative values cover the vertices with at least that degree. The unpartitioned window is
    safe at any scale: ``m`` edges allow at most ``2 * sqrt(m)`` distinct degrees.
    """
    histogram = (
        vertex_degrees(edges).groupBy("degree").agg(F.expr("count(1) AS n_vertices"))
    )
    cumulative_window = "OVER (ORDER BY degree DESC)"
    return histogram.selectExpr(
        "degree",
        "n_vertices",
        f"sum(n_vertices) {cumulative_window} AS n_at_least",
        f"sum(degree * n_vertices) {cumulative_window} / sum(degree * n_vertices) OVER () AS end_share",
    )
