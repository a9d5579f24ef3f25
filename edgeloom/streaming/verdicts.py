"""Incrementally verify claimed matchings from a stream of their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import canonicalize_edges
from edgeloom.operators.verification import verdict
from edgeloom.plans.snapshots import snapshot
from edgeloom.sources.versioned import KeyedTable
from edgeloom.streaming.job import StreamJob

_VERDICT_METRICS = ("size", "has_duplicate", "has_foreign", "has_overmatched")


class ClaimVerdicts(StreamJob):
    """Maintains each claim's ``size`` and ``status``, validated against a static edge list.

    The state store counts occurrences of every claimed edge and vertex. State is keyed per edge and
    vertex rather than by claim alone, so a very large claim is distributed across all partitions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, edges: DataFrame):
        super().__init__(spark, folder)
        self.graph = KeyedTable(
            spark, f"{folder}/graph", "src bigint, dst bigint", ["src", "dst"]
        )
        if not self.graph.exists():
            self.graph.create(canonicalize_edges(edges).distinct())
        self.verdicts = KeyedTable(
            spark,
            f"{folder}/verdicts",
            "claim_id bigint, size bigint, has_duplicate boolean, has_foreign boolean, "
            "has_overmatched boolean, status string",
            ["claim_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        def build_key_expr(kind: str, src: str = "0L", dst: str = "0L") -> str:
            return f"struct('{kind}' AS kind, {src} AS src, {dst} AS dst)"

        key_exprs = (
            build_key_expr("claim"),
            build_key_expr("pair", "least(src, dst)", "greatest(src, dst)"),
            build_key_expr("vertex", "src"),
            build_key_expr("vertex", "dst"),
        )
        return (
            stream.selectExpr(
                "claim_id",
                "src IS NOT NULL AND dst IS NOT NULL AS is_complete",
                f"inline(array({', '.join(key_exprs)}))",
            )
            .filter("is_complete OR kind = 'claim'")
            .groupBy("claim_id", "kind", "src", "dst")
            .agg(F.expr("count_if(is_complete) AS n"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        counts = snapshot(batch)
        claimed_edges = counts.for_join().filter("kind = 'pair'")
        known_edges = self.graph.read(only=claimed_edges).join(
            claimed_edges, ["src", "dst"]
        )
        batch_metrics = (
            counts.frame.unionByName(known_edges.withColumn("kind", F.lit("known")))
            .groupBy("claim_id")
            .agg(
                F.expr("max(n) FILTER (WHERE kind = 'claim') AS size"),
                F.expr("any(kind = 'pair' AND n > 1) AS has_duplicate"),
                F.expr(
                    "count_if(kind = 'pair') > count_if(kind = 'known') AS has_foreign"
                ),
                F.expr("any(kind = 'vertex' AND n > 1) AS has_overmatched"),
            )
        )
        # Sizes and violation flags never decrease, so stored and new metrics merge with max().
        merged = (
            batch_metrics.unionByName(self.verdicts.read(version).drop("status"))
            .groupBy("claim_id")
            .agg(*(F.expr(f"max({name}) AS {name}") for name in _VERDICT_METRICS))
        )
        self.verdicts.merge(
            version, merged.selectExpr("*", verdict(*_VERDICT_METRICS[1:]))
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().select("claim_id", "size", "status")
