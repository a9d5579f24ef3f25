"""Blockwise matching: select source vertices in each block, then resolve conflicts across blocks.

Blocks are key columns, not partitions: all blocks are processed in the same passes, and a skewed
block that holds most of the graph is split across as many tasks as its size requires.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED
from edgeloom.operators.blocks import BLOCK_COLUMNS, DEFAULT_GROUPS, assign_edge_blocks
from edgeloom.operators.graph import graph_vertices, with_source_weight
from edgeloom.operators.independent_sets import random_order_independent_set
from edgeloom.operators.matching import (
    greedy_matching,
    rank_candidates,
    materialize_matching,
    materialize_random_matching,
    materialize_random_source_matching,
    with_mates,
)
from edgeloom.operators.neighborhoods import Subgraph, VertexSets, boundary_edges
from edgeloom.plans.joins import edges_avoiding, join_on_end
from edgeloom.plans.snapshots import Snapshot, snapshot, table_snapshot
from edgeloom.plans.sweeps import MATCHING_SWEEP, start_sweep
from edgeloom.plans.tallies import count_rows_by_group


class Selector(StrEnum):
    """Strategy for selecting the source vertices of a block."""

    GREEDY = "greedy"
    INDEPENDENT_SET = "independent_set"
    ALL = "all"


@dataclass(frozen=True)
class BlockSelection:
    """Each block's ``edges``, ``selected`` vertices, and their outgoing edges (``candidates``)."""

    keys: tuple[str, ...]
    k: int | str
    edges: DataFrame
    selected: DataFrame
    candidates: DataFrame

    def stored(self) -> BlockSelection:
        """Return a copy with the candidate edges materialised for reuse."""
        candidates = self.candidates.select(*self.keys, *BLOCK_COLUMNS, "src", "dst")
        return replace(self, candidates=table_snapshot(candidates).frame)

    def resolve(self, seed: int | None = DEFAULT_SEED) -> Snapshot:
        """Match candidates in block order, breaking ties randomly, or by id if ``seed`` is None.

        The result is maximal among the candidates. It is only guaranteed to be maximal in the
        graph if all vertices were selected.
        """
        candidates = self.candidates.select(*self.keys, *BLOCK_COLUMNS, "src", "dst")
        if seed is None:
            return materialize_matching(candidates, BLOCK_COLUMNS, self.keys)
        block_number = f"2L * {self.k} * block_lo + block_hi"
        return materialize_random_matching(
            candidates, seed, self.keys, tier=block_number
        )

    def funnel(self, matching: DataFrame) -> DataFrame:
        """Return the row count at each stage for each block."""
        return count_rows_by_group(
            [*self.keys, *BLOCK_COLUMNS],
            n_edges=self.edges,
            n_selected=self.selected,
            n_candidates=self.candidates,
            n_matched=matching,
        )

    def vertex_outcomes(self, matching: DataFrame) -> DataFrame:
        """Return the ``selected`` flag and ``mate`` of each vertex within each block."""
        vertex_keys = [*self.keys, *BLOCK_COLUMNS, "id"]
        return (
            with_mates(self.edges, matching, vertex_keys[:-1])
            .join(
                self.selected.selectExpr(*vertex_keys, "true AS selected"),
                vertex_keys,
                "left",
            )
            .selectExpr(*vertex_keys, "selected IS NOT NULL AS selected", "mate")
        )


def select_in_blocks(
    edges: DataFrame,
    selector: Selector | str,
    k: int | str | list[int] = DEFAULT_GROUPS,
    weights: DataFrame | Snapshot | None = None,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
) -> BlockSelection:
    """Run ``selector`` independently on each block of materialised simple edges.

    The greedy selector takes the sources of the block's greedy matching, using ``weights`` or else
    random per-block weights. Its candidates include ``pick``, the ``dst`` matched to their source.
    If ``k`` is a list, the selector runs for each value and ``k`` is added as a key column.
    """
    block_edges = assign_edge_blocks(edges, k)
    group_counts = k
    if isinstance(k, list):
        k, keys = "k", [*keys, "k"]
    group_keys = [*keys, *BLOCK_COLUMNS]
    match Selector(selector):
        case Selector.ALL:
            return BlockSelection(
                tuple(keys),
                k,
                block_edges,
                graph_vertices(block_edges, group_keys),
                block_edges,
            )
        case Selector.GREEDY:
            if weights is None:
                matching = materialize_random_source_matching(
                    block_edges, seed, group_keys, redraw_per=BLOCK_COLUMNS
                )
            else:
                matching = _select_by_weight(edges, weights, group_counts, group_keys)
            sources = matching.frame.selectExpr(*group_keys, "src AS id", "dst AS pick")
            selected = Snapshot(sources, matching.rows)
        case Selector.INDEPENDENT_SET:
            selected = snapshot(
                random_order_independent_set(
                    block_edges, seed, group_keys, BLOCK_COLUMNS
                )
            )
    candidates = join_on_end(
        block_edges, selected.for_join(), "src", "inner", group_keys
    )
    return BlockSelection(tuple(keys), k, block_edges, selected.frame, candidates)


def _select_by_weight(
    edges: DataFrame,
    weights: DataFrame | Snapshot,
    k: int | str | list[int],
    group_keys: Sequence[str],
) -> Snapshot:
    """Compute each block's greedy matching in order of source weight.

    The order does not depend on ``k``, so edges are sorted once and assigned to blocks on read.
    """
    weighted = with_source_weight(edges, weights)
    ranked_edges = table_snapshot(
        rank_candidates(weighted, ["src_weight"]).drop("src_weight")
    )
    n_copies = len(k) if isinstance(k, list) else 1
    block_edges = Snapshot(
        assign_edge_blocks(ranked_edges.frame, k), n_copies * ranked_edges.rows
    )
    matching = start_sweep(block_edges, MATCHING_SWEEP, group_keys).finish()
    ranked_edges.release()
    return matching


def sweep_block_counts(
    edges: DataFrame, group_counts: Sequence[int], weights: DataFrame | None = None
) -> DataFrame:
    """Run greedy block matching on materialised simple edges for several values of ``k`` at once."""
    group_counts = sorted(set(group_counts))
    k_column = F.explode(F.lit(group_counts)).alias("k")
    selection = select_in_blocks(edges, Selector.GREEDY, group_counts, weights)
    matching = selection.resolve(seed=None)
    block_stats = count_rows_by_group(
        ["k", *BLOCK_COLUMNS],
        n_edges=selection.edges,
        n_candidates=selection.candidates,
        size=matching.frame,
        n_addable=edges_avoiding(
            selection.edges, matching.ids(keys=["k"]).for_join(), ["k"]
        ),
    )
    return (
        block_stats.unionByName(
            edges.sparkSession.range(1).select(k_column), allowMissingColumns=True
        )
        .groupBy("k")
        .agg(
            F.expr("count(n_edges) AS n_blocks"),
            F.expr("max(n_edges) AS largest_block"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("n_candidates", "size", "n_addable")
            ),
        )
        .fillna(0)
    )


def greedy_source_boundary(
    edges: DataFrame,
    weights: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> Subgraph:
    """Return the source vertices of the greedy matching and all their edges to non-sources.

    These edges contain the matching but need not form one: a star centred on its smallest id
    keeps all of its edges.
    """
    keys = [key] if key else []
    sources = greedy_matching(edges, weights, seed, keys).selectExpr(*keys, "src AS id")
    return Subgraph(sources, boundary_edges(edges, VertexSets(sources, key)))
