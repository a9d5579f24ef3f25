"""Streaming jobs that update vertex degrees and matchings as edges are added and removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED
from edgeloom.jobs.stored_graph import EDGE_KEY_COLUMNS, StoredGraph
from edgeloom.operators.changes import filter_valid_changes
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import adjacency, canonicalize_edges, explode_endpoints
from edgeloom.operators.matching import (
    matched_pairs,
    random_matching,
    resolve_matching,
    with_mates,
)
from edgeloom.plans.joins import edges_avoiding
from edgeloom.plans.snapshots import Snapshot, lookup, snapshot
from edgeloom.sources.versioned import AppendTable, KeyedTable
from edgeloom.streaming.job import StreamJob


class VertexDegrees(StreamJob):
    """Tracks each vertex's current ``degree`` and ``old_degree`` from the initial simple graph."""

    def __init__(self, spark: SparkSession, job_dir: str, initial_edges: DataFrame):
        super().__init__(spark, job_dir)
        self.graph = _open_graph(spark, job_dir, initial_edges)
        self.degrees = KeyedTable(
            spark,
            f"{job_dir}/degrees",
            "id bigint, old_degree bigint, degree bigint",
            ["id"],
        )
        if not self.degrees.exists():
            degrees = vertex_degrees(self.graph.edges())
            self.degrees.create(
                degrees.selectExpr("id", "degree AS old_degree", "degree")
            )

    def apply(self, batch: DataFrame, version: int) -> None:
        changes = self.graph.merge(batch, version)
        degree_deltas = explode_endpoints(
            changes.frame,
            keep=["0L AS old_degree", "int(present) - int(was_present) AS degree"],
        )
        updated_degrees = (
            degree_deltas.unionByName(
                self.degrees.read(version, only=_distinct_endpoints(changes))
            )
            .groupBy("id")
            .agg(
                F.expr("sum(old_degree) AS old_degree"), F.expr("sum(degree) AS degree")
            )
        )
        self.degrees.merge(version, updated_degrees)

    def result(self) -> DataFrame:
        return self.degrees.read()


class GreedyMatching(StreamJob):
    """Irrevocably matches each added edge on arrival if both endpoints are unmatched."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.accepted = AppendTable(
            spark, f"{job_dir}/matching", "src bigint, dst bigint, change_id bigint"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        added = (
            filter_valid_changes(batch)
            .filter("present")
            .select(*EDGE_KEY_COLUMNS, "change_id", "arrived_at")
        )
        candidates = _filter_addable_edges(
            snapshot(added.distinct()), self.accepted.read(version)
        )
        matched = resolve_matching(candidates, ["arrived_at", "change_id"])
        self.accepted.append(version, matched.drop("arrived_at"))

    def result(self) -> DataFrame:
        return self.accepted.read()


class DynamicMatching(StreamJob):
    """Maintains a maximal matching of a dynamic graph, unmatching a pair only on edge removal.

    After a batch, the only candidate edges are new or incident to a newly unmatched vertex.
    Neighbors and mates are keyed by vertex, so only those relevant to the batch are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        initial_edges: DataFrame,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, job_dir)
        self.seed = seed
        self.graph = _open_graph(spark, job_dir, initial_edges)
        self.neighbors = KeyedTable(
            spark,
            f"{job_dir}/neighbors",
            "id bigint, neighbor bigint",
            ["id", "neighbor"],
            ["id"],
        )
        self.mates = KeyedTable(
            spark, f"{job_dir}/mates", "id bigint, mate bigint", ["id"]
        )
        if not self.neighbors.exists():
            edges = self.graph.edges()
            self.neighbors.create(Snapshot(adjacency(edges), 2 * edges.count()))
        if not self.mates.exists():
            self.mates.create(self._match(self.graph.edges().select(EDGE_KEY_COLUMNS)))

    def apply(self, batch: DataFrame, version: int) -> None:
        changes = self.graph.merge(batch, version)
        added = changes.frame.filter("present AND NOT was_present").select(
            EDGE_KEY_COLUMNS
        )
        removed = changes.frame.filter("was_present AND NOT present").select(
            EDGE_KEY_COLUMNS
        )
        self.neighbors.merge(version, adjacency(added), deletes=adjacency(removed))
        removed_pairs = Snapshot(
            adjacency(removed, other="mate"), 2 * changes.rows
        ).for_join()
        newly_unmatched = snapshot(
            self.mates.read(version, only=removed_pairs).join(
                removed_pairs, ["id", "mate"]
            )
        )
        neighbors = self.neighbors.read(version + 1, only=newly_unmatched)
        candidates = snapshot(
            canonicalize_edges(neighbors, "id", "neighbor").union(added).distinct()
        )
        still_matched = self.mates.read(
            version, only=_distinct_endpoints(candidates)
        ).join(newly_unmatched.for_join(), "id", "anti")
        new_mates = self._match(
            edges_avoiding(candidates.frame, lookup(still_matched.select("id")))
        )
        self.mates.merge(
            version,
            new_mates,
            deletes=newly_unmatched.frame.join(new_mates, "id", "anti"),
        )

    def result(self) -> DataFrame:
        return with_mates(self.graph.edges(), matched_pairs(self.mates.read()))

    def _match(self, edges: DataFrame) -> DataFrame:
        return adjacency(random_matching(edges, self.seed), other="mate")


def _open_graph(
    spark: SparkSession, job_dir: str, initial_edges: DataFrame
) -> StoredGraph:
    graph = StoredGraph(spark, f"{job_dir}/graph")
    if not graph.table.exists():
        graph.create(initial_edges)
    return graph


def _distinct_endpoints(edges: Snapshot) -> DataFrame:
    """Return the distinct endpoints of a batch of edges, prepared as the lookup side of a join."""
    return Snapshot(
        explode_endpoints(edges.frame).distinct(), 2 * edges.rows
    ).for_join()


def _filter_addable_edges(edges: Snapshot, matching: DataFrame) -> DataFrame:
    """Return the edges with no matched endpoint. The matching is scanned but not shuffled."""
    matched_vertices = explode_endpoints(matching).join(
        _distinct_endpoints(edges), "id", "left_semi"
    )
    return edges_avoiding(edges.frame, lookup(matched_vertices))
