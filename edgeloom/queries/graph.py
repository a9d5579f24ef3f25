"""Queries on the friendship graph's structure: edges, vertices, degrees, blocks and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import blocks, components, degrees, graph
from edgeloom.plans.workspace import new_checkpoint_path
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    block_sql,
    read_friend_graph,
    read_friend_edges,
    pairs_sql,
    vertex_attrs,
)
from edgeloom.sources.tables import read_table

_ATTRIBUTE_DEFAULTS = {"weight": 0.0, "marked": False}


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship rows with non-null endpoints, smaller ID first."""
    return read_friend_edges(spark, data_dir)


CANONICAL_EDGES_SQL = pairs_sql("friend_edges")


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate undirected edges, counting the occurrences of each in either direction."""
    return graph.deduplicate_edges(read_friend_edges(spark, data_dir))


DISTINCT_EDGES_SQL = (
    f"{VIEWS_SQL} SELECT src, dst, count(*) AS n_rows FROM edges GROUP BY ALL"
)


def edge_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate edges that exist in the friendship graph."""
    candidates = read_table(spark, data_dir, "candidate_edges")
    return graph.edge_intersection(read_friend_edges(spark, data_dir), candidates)


EDGE_INTERSECTION_SQL = (
    f"{pairs_sql('friend_edges')} INTERSECT {pairs_sql('candidate_edges')}"
)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertices in the edge list."""
    return graph.graph_vertices(read_friend_edges(spark, data_dir))


GRAPH_VERTICES_SQL = f"{VIEWS_SQL} SELECT DISTINCT id FROM ends"


def random_vertex_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a reproducible, uniformly random weight."""
    return graph.random_vertex_weights(graph_vertices(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree, including duplicate edges, and its distinct neighbour count."""
    return degrees.degrees_and_neighbors(read_friend_edges(spark, data_dir))


VERTEX_DEGREES_SQL = f"""{VIEWS_SQL}
SELECT id, count(*) AS degree, count(DISTINCT nullif(other, id)) AS n_neighbors
FROM ends GROUP BY id"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of graph size and data quality metrics."""
    return degrees.graph_summary(read_table(spark, data_dir, "friend_edges"))


GRAPH_SUMMARY_SQL = f"""{VIEWS_SQL}
SELECT count(*) AS n_vertices,
    (SELECT count(*) FROM edges) AS n_edges,
    coalesce(max(degree), 0) AS max_degree,
    (SELECT count(*) FROM edges WHERE src = dst) AS n_loops,
    (SELECT count(*) FROM simple) AS n_simple_edges,
    (SELECT count(*) FROM friend_edges WHERE src IS NULL OR dst IS NULL) AS n_null_rows
FROM end_counts"""


def max_degree_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-degree vertex and its degree."""
    return degrees.max_degree_vertex(read_friend_edges(spark, data_dir))


MAX_DEGREE_VERTEX_SQL = f"{VIEWS_SQL} FROM end_counts ORDER BY degree DESC, id LIMIT 1"


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices per degree, with the count and endpoint share at or above that degree."""
    return degrees.degree_distribution(read_friend_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""{VIEWS_SQL}
SELECT degree, count(*) AS n_vertices,
    (sum(count(*)) OVER busier)::BIGINT AS n_at_least,
    sum(sum(degree)) OVER busier / (SELECT count(*) FROM spokes) AS end_share
FROM degrees GROUP BY degree WINDOW busier AS (ORDER BY degree DESC)"""


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to the ``weight`` and ``marked`` attributes of both endpoints."""
    attributes = vertex_attrs(spark, data_dir)
    return graph.edge_triplets(
        read_friend_edges(spark, data_dir), attributes, _ATTRIBUTE_DEFAULTS
    )


EDGE_TRIPLETS_SQL = f"""{VIEWS_SQL}
SELECT src, dst,
    coalesce(a.weight, 0) AS src_weight, coalesce(a.marked, false) AS src_marked,
    coalesce(b.weight, 0) AS dst_weight, coalesce(b.marked, false) AS dst_marked
FROM edges LEFT JOIN vertex_attrs a ON a.id = src LEFT JOIN vertex_attrs b ON b.id = dst"""


def edges_by_source_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges by source weight, the order in which greedy matching processes them."""
    return graph.rank_edges_by_source_weight(
        read_friend_edges(spark, data_dir), vertex_attrs(spark, data_dir)
    )


EDGES_BY_SOURCE_WEIGHT_SQL = f"""{VIEWS_SQL}
SELECT row_number() OVER (ORDER BY coalesce(weight, 0), src, dst) AS position,
    src, dst, coalesce(weight, 0) AS weight
FROM edges LEFT JOIN vertex_attrs ON id = src"""


def aggregate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate marked neighbours per vertex: count, minimum ID and whether any weighs less."""

    def build_message(sender: str, receiver: str):
        payload = f"struct({sender} AS sender, {sender}_weight < {receiver}_weight AS is_lighter)"
        return F.expr(f"if({sender}_marked, {payload}, NULL)")

    attributes = vertex_attrs(spark, data_dir)
    return graph.aggregate_neighbors(
        graph.edge_triplets(
            read_friend_graph(spark, data_dir), attributes, _ATTRIBUTE_DEFAULTS
        ),
        build_message("dst", "src"),
        build_message("src", "dst"),
        F.expr("count(1) AS n_senders"),
        F.expr("min(message.sender) AS min_sender"),
        F.expr("any(message.is_lighter) AS any_lighter"),
    )


AGGREGATE_NEIGHBORS_SQL = f"""{VIEWS_SQL}
SELECT spokes.id, count(*) AS n_senders, min(other) AS min_sender,
    bool_or(coalesce(sender.weight, 0) < coalesce(own.weight, 0)) AS any_lighter
FROM spokes
    JOIN vertex_attrs sender ON sender.id = other AND sender.marked
    LEFT JOIN vertex_attrs own ON own.id = spokes.id
GROUP BY spokes.id"""


def edge_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each canonical edge to its block."""
    return blocks.assign_edge_blocks(read_friend_edges(spark, data_dir))


EDGE_BLOCKS_SQL = f"{VIEWS_SQL} SELECT {block_sql()}, src, dst FROM edges"


def canonical_edge_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``edge_blocks`` to a Parquet table partitioned by block and read it back."""
    path = f"{output_dir or new_checkpoint_path(spark, 'edge-blocks')}/edges"
    block_edges = edge_blocks(spark, data_dir)
    block_edges.write.partitionBy(*blocks.BLOCK_COLUMNS).parquet(path)
    return (
        spark.read.schema(block_edges.schema).parquet(path).select(block_edges.columns)
    )


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and vertices in each block to show skew across blocks."""
    return blocks.block_sizes(read_friend_edges(spark, data_dir))


BLOCK_SIZES_SQL = f"""{VIEWS_SQL}
SELECT block_lo, block_hi, count(*) // 2 AS n_edges, count(DISTINCT id) AS n_vertices
FROM (SELECT {block_sql()}, unnest([src, dst]) AS id FROM edges) GROUP BY ALL"""


def block_bipartiteness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each block is bipartite and count its non-bipartite components."""
    return blocks.block_bipartiteness(read_friend_graph(spark, data_dir))


def component_matching_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected component with an upper bound on its matching size."""
    sizes = components.component_sizes(read_friend_graph(spark, data_dir))
    return sizes.selectExpr("*", "n_vertices div 2 AS matching_upper_bound")
