"""Bipartite graphs with a separate id space for each side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED
from edgeloom.operators.graph import adjacency
from edgeloom.operators.matching import greedy_matching
from edgeloom.operators.maximum import maximum_two_sided_matching
from edgeloom.plans.ordering import ranked
from edgeloom.plans.snapshots import snapshot


class BipartiteGraph:
    """A simple graph built from the distinct, non-null pairs in columns ``left`` and ``right``.

    Ids on both sides may use all 64 bits, so vertices are reindexed: left side first, each side in
    id order. ``edges`` holds the new indices as ``src`` and ``dst`` alongside the original columns.
    """

    def __init__(self, df: DataFrame, left: str, right: str):
        self.left, self.right = left, right
        edges = snapshot(df.select(left, right).dropna().distinct()).frame
        endpoints_sql = (
            f"array(struct(false AS is_right, {left} AS id), "
            f"struct(true AS is_right, {right} AS id))"
        )
        vertices = edges.selectExpr(f"inline({endpoints_sql})").distinct()
        self._vertices = snapshot(ranked(vertices, ["is_right", "id"]))
        for column, endpoint, side_filter in (
            (left, "src", "NOT is_right"),
            (right, "dst", "is_right"),
        ):
            id_map = self._vertices.for_join().filter(side_filter)
            edges = edges.join(
                id_map.selectExpr(f"id AS {column}", f"_rank AS {endpoint}"), column
            )
        self.edges = edges

    def greedy_matching(self, left_weights: DataFrame) -> DataFrame:
        """Match greedily by ascending left vertex weight, breaking ties by left and right id."""
        id_map = self._vertices.frame.filter("NOT is_right")
        weights = id_map.join(left_weights, "id").selectExpr("_rank AS id", "weight")
        return greedy_matching(self.edges, weights).select(self.left, self.right)

    def maximum_matching(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return each vertex (``is_right``, ``id``) with its ``mate`` in a maximum matching.

        ``in_cover`` flags a vertex cover that contains one endpoint of each matched edge.
        """
        result = maximum_two_sided_matching(self.edges.select("src", "dst"), seed)
        original_ids = self._vertices.for_join().selectExpr(
            "_rank AS neighbor", "id AS mate"
        )
        mates = adjacency(result.matching).join(original_ids, "neighbor")
        return (
            self._vertices.frame.join(
                mates.selectExpr("id AS _rank", "mate"), "_rank", "left"
            )
            .join(
                result.cover.selectExpr("id AS _rank", "true AS in_cover"),
                "_rank",
                "left",
            )
            .select(
                "is_right", "id", "mate", F.expr("in_cover IS NOT NULL AS in_cover")
            )
        )
