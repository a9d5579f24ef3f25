"""Summarize run history and use it to recommend a variant for a new graph.

The history has one row per run: the ``graph_name`` and graph profile, the ``variant``, the matching
``size``, the runtime in ``seconds`` and an ``out_of_memory`` flag. The results table of
``publish.publish_best_matchings`` has this format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.variants import BLOCK_GREEDY, BLOCK_ORDER, RANDOM_ORDER
from edgeloom.plans.snapshots import lookup

PROFILE = ("n_vertices", "n_edges", "max_degree")
STANDARD_VARIANTS = (BLOCK_GREEDY.name, BLOCK_ORDER.name)

# Graphs are similar if they share a prefix of these buckets. A longer prefix is a closer match.
_PROFILE_BUCKET_EXPRS = (
    "floor(log10(n_edges))",
    "floor(log2(n_edges / n_vertices))",
    "floor(log(8, max_degree / (n_edges / n_vertices)))",
    "floor(log2(n_edges))",
)


def compute_graph_profiles(edges: DataFrame, key: str = "graph_name") -> DataFrame:
    """Compute the ``PROFILE`` statistics of each graph from its simple edges."""
    return (
        vertex_degrees(edges, [key])
        .groupBy(key)
        .agg(
            F.expr("count(1) AS n_vertices"),
            F.expr("sum(degree) div 2 AS n_edges"),
            F.expr("max(degree) AS max_degree"),
        )
    )


def summarize_runs(
    history: DataFrame, variants: Sequence[str] = STANDARD_VARIANTS
) -> DataFrame:
    """Return the run count, failure count and best finished run, if any, per graph and variant.

    Graphs are keyed by name and edge count. Runs are ranked by largest size, then shortest runtime,
    then smallest ``run_id``. ``is_best`` flags the best run for each graph.
    """
    sort_key = F.when(
        F.col("finished"), F.struct((-F.col("size")).alias("lack"), "seconds", "run_id")
    )
    variant_stats = (
        F.struct(
            F.lit(name).alias("variant"),
            F.count_if(is_variant).alias("n_runs"),
            F.count_if(is_variant & ~F.col("finished")).alias("n_failed"),
            F.min(F.when(is_variant, sort_key)).alias("best"),
        )
        for name in variants
        for is_variant in [F.col("variant") == name]
    )
    return (
        _filter_valid_runs(history, variants)
        .groupBy("graph_name", "n_edges")
        .agg(F.min(sort_key).alias("winner"), F.array(*variant_stats).alias("variants"))
        .selectExpr("* EXCEPT (variants)", "inline(variants)")
        .selectExpr(
            "* EXCEPT (winner, best)",
            "best.run_id AS best_run_id",
            "-best.lack AS size",
            "best.seconds",
            "coalesce(best = winner, false) AS is_best",
        )
    )


def recommend_variants(
    profiles: DataFrame,
    history: DataFrame,
    variants: Sequence[str] = STANDARD_VARIANTS,
    size_tolerance: float = 0.005,
    max_failure_rate: float = 0.2,
    min_similar_graphs: int = 3,
) -> DataFrame:
    """Recommend a ``variant`` for each profiled graph, deterministically for a given history.

    Each variant is evaluated on the most similar graphs it has run on, using at least
    ``min_similar_graphs`` where available. It is excluded if its out-of-memory rate on those graphs
    exceeds ``max_failure_rate``. The fastest remaining variant with an expected size within
    ``size_tolerance`` of the best is chosen. Falls back to random order if none qualifies.
    """
    metrics = {
        "failure_share": "int(NOT finished)",
        "pairs_per_vertex": "if(finished, least(size / n_vertices, 0.5), NULL)",
        "log_seconds_per_edge": "if(finished, ln(seconds) - ln(n_edges), NULL)",
    }
    # Decimal sums are exact in any order. Graphs are weighted equally, regardless of run count.
    graph_stats = (
        _filter_valid_runs(history, variants)
        .filter("n_vertices > 0 AND max_degree > 0")
        .groupBy("graph_name", *PROFILE, "variant")
        .agg(
            *(
                F.avg(F.expr(sql).cast("decimal(18, 12)")).alias(n)
                for n, sql in metrics.items()
            )
        )
    )
    bucket_stats = (
        _explode_similarity_buckets(graph_stats)
        .groupBy("cell", "variant")
        .agg(
            F.expr("count(1) AS n_similar_graphs"),
            *(F.avg(name).alias(name) for name in metrics),
        )
        .filter(f"n_similar_graphs >= {min_similar_graphs} OR size(cell) = 0")
    )
    candidates = (
        _explode_similarity_buckets(profiles)
        .join(lookup(bucket_stats), "cell")
        .withColumn("expected_size", F.expr("n_vertices * double(pairs_per_vertex)"))
        .withColumn("expected_seconds", F.expr("n_edges * exp(log_seconds_per_edge)"))
        .repartition("graph_name")
    )
    best_size = "max(expected_size) OVER (PARTITION BY graph_name)"
    for condition in (
        "size(cell) = max(size(cell)) OVER (PARTITION BY graph_name, variant)",
        f"failure_share <= {max_failure_rate}",
        f"expected_size >= {1 - size_tolerance}D * {best_size}",
        "row_number() OVER (PARTITION BY graph_name ORDER BY expected_seconds, variant) = 1",
    ):
        candidates = candidates.withColumn("stays", F.expr(condition)).filter("stays")
    recommendations = candidates.select(
        "graph_name", "variant", "expected_size", "expected_seconds", "n_similar_graphs"
    )
    defaults = {"variant": RANDOM_ORDER.name, "n_similar_graphs": 0}
    return profiles.join(recommendations, "graph_name", "left").fillna(defaults)


def _filter_valid_runs(history: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Keep runs that either ran out of memory or ``finished`` with a valid size and runtime."""
    is_oom = F.expr("out_of_memory <=> true")
    has_valid_metrics = F.expr("size > 0 AND seconds > 0 AND seconds < double('inf')")
    is_eligible = F.col("variant").isin(*variants) & (F.col("n_edges") > 0)
    return history.filter(is_eligible & (is_oom | has_valid_metrics)).withColumn(
        "finished", ~is_oom
    )


def _explode_similarity_buckets(profiles: DataFrame) -> DataFrame:
    """Emit one row per graph and bucket prefix, so similar graphs share an equi-join key."""
    prefixes = (
        f"array({', '.join(_PROFILE_BUCKET_EXPRS[:n])})"
        for n in range(len(_PROFILE_BUCKET_EXPRS) + 1)
    )
    return profiles.selectExpr("*", f"explode(array({', '.join(prefixes)})) AS cell")
