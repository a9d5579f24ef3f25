"""Approximate statistics from mergeable sketches, for profiling a graph before a long job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import explode_endpoints

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14
_QUANTILE_ACCURACY = 10_000
# Twelve counters per potential hub keep the count error below a quarter of the hub threshold.
_COUNTERS_PER_HUB = 12


def approx_graph_size(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``approx_vertices``, ``approx_edges`` and the exact ``n_rows`` for each graph.

    Expects ``src <= dst``. Rows with two null endpoints only keep their graph in the result.
    """

    def sketch_sql(value_expr: str) -> str:
        return f"hll_sketch_agg({value_expr}, {_HLL_LOG_BUCKETS})"

    vertex_sketch = f"hll_union({sketch_sql('src')}, {sketch_sql('dst')})"
    edge_hash = "if(src < dst, xxhash64(src, dst), NULL)"
    return edges.groupBy(*keys).agg(
        F.expr("count(src) AS n_rows"),
        F.expr(f"hll_sketch_estimate({vertex_sketch}) AS approx_vertices"),
        F.expr(f"hll_sketch_estimate({sketch_sql(edge_hash)}) AS approx_edges"),
    )


def approx_degree_quantiles(edges: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Estimate the ``degree`` at each ``permille``, with a relative rank error of at most 0.01%."""
    fractions = [permille / 1000 for permille in permilles]
    return (
        vertex_degrees(edges)
        .agg(
            F.percentile_approx("degree", fractions, _QUANTILE_ACCURACY).alias(
                "degrees"
            )
        )
        .selectExpr("posexplode(degrees) AS (position, degree)")
        .select(F.get(F.lit(list(permilles)), "position").alias("permille"), "degree")
    )


def approx_hub_vertices(edges: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the vertices that account for at least ``1 / inverse_support`` of all edge endpoints.

    Returns each with its ``approx_degree``. A single scan builds a frequent-items sketch, so no
    vertices are shuffled. Vertices below half the threshold are never reported; those between half
    and the full threshold may be.
    """
    top_k_expr = f"approx_top_k(id, {2 * inverse_support}, {_COUNTERS_PER_HUB * inverse_support})"
    return (
        explode_endpoints(edges)
        .selectExpr("count(1) AS n_ends", f"{top_k_expr} AS frequent")
        .selectExpr("n_ends", "inline(frequent) AS (id, approx_degree)")
        .filter(f"approx_degree >= 0.75D * n_ends / {inverse_support}")
        .drop("n_ends")
    )
