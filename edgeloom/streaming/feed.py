"""Streaming jobs over the edge change feed: current edge state, hourly activity and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.jobs.stored_graph import EDGE_KEY_COLUMNS, StoredGraph
from edgeloom.operators.blocks import BLOCK_COLUMNS, DEFAULT_GROUPS, assign_edge_blocks
from edgeloom.operators.changes import filter_valid_changes, get_latest_changes
from edgeloom.operators.graph import simple_edges
from edgeloom.operators.neighborhoods import VertexSets
from edgeloom.plans.snapshots import lookup
from edgeloom.sources.versioned import AppendTable, KeyedTable
from edgeloom.streaming.job import StreamJob


class CurrentEdges(StreamJob):
    """Upserts the latest change for each edge, so late-arriving rows never overwrite newer ones."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = StoredGraph(spark, f"{folder}/edges").table

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_changes(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.states.merge(version, batch)

    def result(self) -> DataFrame:
        return self.states.read()


class BlockActivity(StreamJob):
    """Counts distinct changes per UTC hour and block, updating past windows for late data."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_GROUPS):
        super().__init__(spark, folder)
        self.k = k
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            "hour_start timestamp, block_lo int, block_hi int, "
            "n_added bigint, n_removed bigint, n_late bigint",
            ["hour_start", *BLOCK_COLUMNS],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            assign_edge_blocks(
                filter_valid_changes(stream).dropDuplicates(["change_id"]), self.k
            )
            .groupBy(F.window("changed_at", "1 hour"), *BLOCK_COLUMNS)
            .agg(
                F.expr("count_if(present) AS n_added"),
                F.expr("count_if(NOT present) AS n_removed"),
                F.expr("count_if(arrived_at > changed_at + INTERVAL 1 HOUR) AS n_late"),
            )
            .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.hours.merge(version, batch)

    def result(self) -> DataFrame:
        return self.hours.read()


class ViolationAlerts(StreamJob):
    """Emits an alert when a change removes a claimed edge or links two members of a vertex set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        claims: DataFrame,
        vertex_sets: DataFrame,
    ):
        super().__init__(spark, folder)
        self.claimed = lookup(simple_edges(claims, ["claim_id"]))
        self.sets = VertexSets(vertex_sets, "set_id")
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            "change_id bigint, kind string, owner_id bigint, src bigint, dst bigint",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        changes = filter_valid_changes(batch)
        removed_edges = changes.filter("NOT present").join(
            self.claimed, EDGE_KEY_COLUMNS
        )
        intra_set_edges = self.sets.holding(
            self.sets.holding(changes.filter("present"), "src"), "dst"
        )
        alerts = removed_edges.selectExpr(
            "change_id",
            "'matched_edge_removed' AS kind",
            "claim_id AS owner_id",
            *EDGE_KEY_COLUMNS,
        ).union(
            intra_set_edges.selectExpr(
                "change_id", "'members_linked'", "set_id", *EDGE_KEY_COLUMNS
            )
        )
        # Deduplicate redeliveries against past alerts; changes without an alert need no state.
        new_alerts = alerts.distinct().join(
            self.alerts.read(version), "change_id", "left_anti"
        )
        self.alerts.append(version, new_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()
