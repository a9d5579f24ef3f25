"""Group edges into blocks by the unordered pair of their endpoint ids modulo ``k``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.components import connected_components
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import edge_triplets
from edgeloom.plans.snapshots import table_snapshot

BLOCK_COLUMNS = ("block_lo", "block_hi")
DEFAULT_GROUPS = 4


def assign_edge_blocks(
    edges: DataFrame, k: int | str | list[int] = DEFAULT_GROUPS
) -> DataFrame:
    """Assign each edge to a block, given ``k`` vertex groups; ``k`` may be a column name.

    Remainders keep the sign of the id, so with ``k=4`` edge (-1, 6) is in block (-1, 2). If ``k`` is
    a list, each edge is emitted once per value, with that value in a new column ``k``.
    """
    if isinstance(k, list):
        return assign_edge_blocks(
            edges.select(F.explode(F.lit(k)).alias("k"), "*"), "k"
        )
    if isinstance(k, int) and k < 1:
        raise ValueError(f"The number of vertex groups must be positive, not {k}")
    return edges.selectExpr(
        f"cast(least(src % {k}, dst % {k}) AS int) AS block_lo",
        f"cast(greatest(src % {k}, dst % {k}) AS int) AS block_hi",
        "*",
    )


def block_sizes(edges: DataFrame, k: int = DEFAULT_GROUPS) -> DataFrame:
    """Return ``n_edges`` and ``n_vertices`` for each block of canonical edges."""
    return (
        vertex_degrees(assign_edge_blocks(edges, k), BLOCK_COLUMNS)
        .groupBy(*BLOCK_COLUMNS)
        .agg(F.expr("sum(degree) div 2 AS n_edges"), F.expr("count(1) AS n_vertices"))
    )


def block_bipartiteness(edges: DataFrame, k: int = DEFAULT_GROUPS) -> DataFrame:
    """Count the components in each block of simple edges, and how many contain an odd cycle."""
    block_edges = table_snapshot(assign_edge_blocks(edges, k))
    labels = connected_components(block_edges, BLOCK_COLUMNS)
    # Blocks between two different vertex groups are bipartite by construction.
    same_group = "block_lo = block_hi"
    triplets = edge_triplets(
        block_edges.frame.filter(same_group),
        labels.filter(same_group),
        {"component": None, "side": None},
        keys=BLOCK_COLUMNS,
    )
    odd_cycle_components = triplets.filter("src_side = dst_side").selectExpr(
        *BLOCK_COLUMNS, "src_component AS component", "true AS is_odd"
    )
    return (
        labels.selectExpr(*BLOCK_COLUMNS, "component", "false AS is_odd")
        .unionByName(odd_cycle_components)
        .distinct()
        .groupBy(*BLOCK_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_odd) AS n_components"),
            F.expr("count_if(is_odd) AS n_odd_components"),
            F.expr("NOT any(is_odd) AS is_bipartite"),
        )
    )
