"""Matching queries over the friendship graph, follower graph, candidate edges and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.resumable import run_resumable_matching
from edgeloom.operators import (
    block_matching,
    cover,
    leaves,
    matching,
    maximum,
    variants,
)
from edgeloom.operators.bipartite import BipartiteGraph
from edgeloom.operators.blocks import BLOCK_COLUMNS
from edgeloom.operators.cooccurrence import match_by_cooccurrence
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.plans.snapshots import table_snapshot
from edgeloom.plans.workspace import new_persistent_path, new_checkpoint_path
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    block_sql,
    read_friend_graph,
    read_friend_edges,
    greedy_pass_sql,
    pairs_sql,
    materialize_friend_graph,
    vertex_attrs,
)
from edgeloom.sources.edge_files import read_edges
from edgeloom.sources.tables import read_table

_BULK_QUANTITY = 40
_GROUP_COUNTS = [1, 2, 4, 8]


def resolve_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a matching from the candidate edges, resolving conflicts by highest score."""
    return matching.best_score_matching(read_table(spark, data_dir, "candidate_edges"))


RESOLVE_MATCHING_SQL = f"""
WITH RECURSIVE best AS (
    SELECT src, dst, max(score) AS score FROM ({pairs_sql("candidate_edges", "score")})
    WHERE src < dst GROUP BY ALL),
{greedy_pass_sql("kept", "FROM best", "score DESC NULLS LAST")}
SELECT src, dst, score FROM kept"""


def greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a greedy maximal matching in ascending order of source vertex weight."""
    return matching.greedy_matching(
        read_friend_graph(spark, data_dir), vertex_attrs(spark, data_dir)
    )


_GREEDY_SQL = f"{VIEWS_SQL}, {greedy_pass_sql('kept', 'FROM weighted', 'weight')}"

GREEDY_MATCHING_SQL = f"{_GREEDY_SQL} SELECT src, dst FROM kept"


def luby_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of a maximal matching computed with random edge priorities."""
    return matching.random_matching(read_friend_graph(spark, data_dir))


def random_maximal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex and its mate in a maximal matching with random edge priorities."""
    edges = read_friend_edges(spark, data_dir).filter("src < dst")
    return matching.with_mates(edges, luby_matching(spark, data_dir))


def low_degree_first_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal matching that prioritizes the lowest-degree vertices."""
    return matching.low_degree_first_matching(materialize_friend_graph(spark, data_dir))


LOW_DEGREE_FIRST_MATCHING_SQL = f"""{VIEWS_SQL},
sized AS (
    SELECT src, dst, least(a.degree, b.degree) AS low, greatest(a.degree, b.degree) AS high
    FROM simple JOIN degrees a ON a.id = src JOIN degrees b ON b.id = dst),
{greedy_pass_sql("kept", "FROM sized", "low, high")}
SELECT src, dst FROM kept"""


def resumable_id_order_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a maximal matching in ascending ID order, stopping after one pass and resuming."""
    job_dir = output_dir or new_persistent_path(spark, "resumable-matching")
    job_args = (
        read_friend_graph(spark, data_dir),
        f"{job_dir}/progress",
        f"{job_dir}/matching",
    )
    run_resumable_matching(*job_args, max_passes=1)
    run_resumable_matching(*job_args)
    return read_edges(spark, f"{job_dir}/matching")


ID_ORDER_MATCHING_SQL = (
    f"{VIEWS_SQL}, {greedy_pass_sql('kept', 'FROM simple')} SELECT src, dst FROM kept"
)


def _select_greedy_candidates(
    spark: SparkSession, data_dir: str
) -> block_matching.BlockSelection:
    edges = materialize_friend_graph(spark, data_dir)
    return variants.BLOCK_GREEDY.select(edges, vertex_attrs(spark, data_dir))


def _block_stages_sql(group_counts: list[int]) -> str:
    return f"""{VIEWS_SQL},
blocked AS (SELECT *, {block_sql("k")} FROM (SELECT *, unnest({group_counts}) AS k FROM weighted)),
{greedy_pass_sql("picks", "FROM blocked", "weight", ["k", *BLOCK_COLUMNS])},
candidates AS (
    SELECT blocked.*, blocked.dst = picks.dst AS is_pick
    FROM blocked JOIN picks USING (k, block_lo, block_hi, src)),
{greedy_pass_sql("kept", "FROM candidates", "block_lo, block_hi", ["k"])}"""


def block_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's candidate edges, flagging those picked by its greedy selector."""
    candidates = _select_greedy_candidates(spark, data_dir).candidates
    return candidates.selectExpr(*BLOCK_COLUMNS, "src", "dst", "dst = pick AS is_pick")


BLOCK_CANDIDATES_SQL = f"{_block_stages_sql([4])} SELECT block_lo, block_hi, src, dst, is_pick FROM candidates"


def block_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges per block at each stage of the greedy block matching."""
    selection = _select_greedy_candidates(spark, data_dir).stored()
    return selection.funnel(selection.resolve(seed=None).frame)


BLOCK_FUNNEL_SQL = f"""{_block_stages_sql([4])}
SELECT blocked.block_lo, blocked.block_hi, count(*) AS n_edges,
    count(*) FILTER (candidates.is_pick) AS n_selected,
    count(candidates.k) AS n_candidates, count(kept.k) AS n_matched
FROM blocked LEFT JOIN candidates USING (src, dst) LEFT JOIN kept USING (src, dst)
GROUP BY ALL"""


def block_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block balance and greedy block matching size for 1, 2, 4 and 8 groups."""
    edges = materialize_friend_graph(spark, data_dir)
    return block_matching.sweep_block_counts(
        edges, _GROUP_COUNTS, vertex_attrs(spark, data_dir)
    )


BLOCK_COUNT_SWEEP_SQL = f"""{_block_stages_sql(_GROUP_COUNTS)},
sizes AS (SELECT k, count(*) AS n FROM blocked GROUP BY k, block_lo, block_hi),
used AS (SELECT k, unnest([src, dst]) AS id FROM kept),
addable AS (
    FROM blocked e
    ANTI JOIN used a ON a.k = e.k AND a.id = src ANTI JOIN used b ON b.k = e.k AND b.id = dst)
SELECT k,
    (SELECT count(*) FROM sizes WHERE k = s.k) AS n_blocks,
    (SELECT coalesce(max(n), 0) FROM sizes WHERE k = s.k) AS largest_block,
    (SELECT count(*) FROM candidates WHERE k = s.k) AS n_candidates,
    (SELECT count(*) FROM kept WHERE k = s.k) AS size,
    (SELECT count(*) FROM addable WHERE k = s.k) AS n_addable
FROM (SELECT unnest({_GROUP_COUNTS}) AS k) s"""


def block_greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the greedy matching variant on the edge table, resampling weights per block."""
    return variants.match(read_friend_edges(spark, data_dir), "bipartitealgo")


def block_order_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the edge table using the variant that processes all edges in block order."""
    return variants.match(read_friend_edges(spark, data_dir), "alonitai")


def mis_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the edge table using the variant that selects an independent set per block."""
    return variants.match(read_friend_edges(spark, data_dir), "mis")


def greedy_source_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from the greedy matching's source vertices to non-source vertices."""
    edges = materialize_friend_graph(spark, data_dir)
    return block_matching.greedy_source_boundary(
        edges, vertex_attrs(spark, data_dir)
    ).edges


GREEDY_SOURCE_BOUNDARY_SQL = f"""{_GREEDY_SQL}
FROM simple WHERE src IN (SELECT src FROM kept) AND dst NOT IN (SELECT src FROM kept)"""


def coarsen_by_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Coarsen the graph by contracting each edge of its greedy matching.

    Writes the mapping from old to new vertex IDs to the ``id_map`` table.
    """
    edges = materialize_friend_graph(spark, data_dir)
    coarse = matching.coarsen(
        edges, matching.greedy_matching(edges, vertex_attrs(spark, data_dir))
    )
    coarse.id_map.write.parquet(
        f"{output_dir or new_checkpoint_path(spark, 'coarsening')}/id_map"
    )
    return coarse.edges


COARSEN_BY_MATCHING_SQL = f"""{_GREEDY_SQL},
moved AS (
    SELECT coalesce(a.src, e.src) AS src, coalesce(b.src, e.dst) AS dst
    FROM simple e LEFT JOIN kept a ON a.dst = e.src LEFT JOIN kept b ON b.dst = e.dst)
SELECT src, dst, count(*) AS n_edges FROM ({pairs_sql("moved")}) WHERE src < dst GROUP BY ALL"""


def matching_vertex_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal matching and select a minimal vertex cover from its endpoints."""
    return cover.matching_vertex_cover(materialize_friend_graph(spark, data_dir))


def leaf_reduction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vertex with its mate from leaf reduction and its degree in the remaining core.

    Writes the core's edges to the ``core_edges`` table.
    """
    edges = table_snapshot(read_friend_graph(spark, data_dir))
    pairs, core = leaves.leaf_reduction(edges)
    core.frame.write.parquet(
        f"{output_dir or new_checkpoint_path(spark, 'leaf-reduction')}/core_edges"
    )
    return (
        matching.with_mates(edges.frame, pairs.frame)
        .join(vertex_degrees(core.frame), "id", "left")
        .selectExpr("id", "coalesce(degree, 0) AS core_degree", "mate")
    )


def near_maximum_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex and its mate in a matching of at least 97% of the maximum size."""
    edges = table_snapshot(read_friend_graph(spark, data_dir))
    return matching.with_mates(edges.frame, maximum.near_maximum_matching(edges))


def _follower_graph(spark: SparkSession, data_dir: str) -> BipartiteGraph:
    return BipartiteGraph(
        read_table(spark, data_dir, "follow_edges"), "follower_id", "channel_id"
    )


def bipartite_greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match followers to channels in ascending order of follower weight."""
    return _follower_graph(spark, data_dir).greedy_matching(
        vertex_attrs(spark, data_dir)
    )


BIPARTITE_GREEDY_MATCHING_SQL = f"""
WITH RECURSIVE follows AS (
    SELECT DISTINCT follower_id, channel_id, coalesce(weight, 0) AS weight,
        2 * follower_id::HUGEINT AS src, 2 * channel_id::HUGEINT + 1 AS dst
    FROM follow_edges LEFT JOIN vertex_attrs ON id = follower_id
    WHERE follower_id IS NOT NULL AND channel_id IS NOT NULL),
{greedy_pass_sql("kept", "FROM follows", "weight")}
SELECT follower_id, channel_id FROM kept"""


def maximum_bipartite_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximum follower-channel matching and a vertex cover that certifies optimality."""
    vertices = _follower_graph(spark, data_dir).maximum_matching()
    side_expr = "if(is_right, 'channel', 'follower') AS side"
    return vertices.selectExpr(side_expr, "id", "mate", "in_cover")


def copurchase_part_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match parts in descending order of how often they are ordered together in bulk."""
    bulk_items = read_table(spark, data_dir, "lineitem").filter(
        f"l_quantity >= {_BULK_QUANTITY} AND NOT isnan(l_quantity)"
    )
    pairs = match_by_cooccurrence(
        bulk_items.selectExpr("l_orderkey AS basket", "bigint(l_partkey) AS id")
    )
    return pairs.withColumnRenamed("n_baskets", "n_orders")


COPURCHASE_PART_PAIRING_SQL = f"""
WITH RECURSIVE bulk AS (
    SELECT DISTINCT l_orderkey, l_partkey FROM lineitem
    WHERE l_quantity >= {_BULK_QUANTITY} AND NOT isnan(l_quantity)),
links AS (
    SELECT a.l_partkey AS src, b.l_partkey AS dst, count(*) AS n_orders
    FROM bulk a JOIN bulk b USING (l_orderkey) WHERE a.l_partkey < b.l_partkey GROUP BY ALL),
{greedy_pass_sql("kept", "FROM links", "n_orders DESC")}
SELECT src, dst, n_orders FROM kept"""
