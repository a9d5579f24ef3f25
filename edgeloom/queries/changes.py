"""Queries that apply the change feed to stored tables in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.stored_graph import StoredGraph, get_matching_table, update_matching
from edgeloom.operators.changes import apply_changes
from edgeloom.operators.claims import get_valid_pairs
from edgeloom.plans.snapshots import snapshot
from edgeloom.plans.workspace import new_checkpoint_path
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    read_change_feed,
    read_earliest_claims,
    read_friend_graph,
    greedy_pass_sql,
    materialize_friend_graph,
)


def merge_edge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the full change feed into the stored friendship graph and return its edges."""
    graph = StoredGraph(
        spark, f"{output_dir or new_checkpoint_path(spark, 'merge')}/graph"
    )
    if not graph.table.exists():
        graph.create(read_friend_graph(spark, data_dir))
    graph.merge(read_change_feed(spark, data_dir))
    return graph.edges()


MERGE_EDGE_CHANGES_SQL = f"{VIEWS_SQL} FROM merged"


def update_matching_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the earliest claim from the change feed and return kept, dropped and added pairs."""
    edges = materialize_friend_graph(spark, data_dir)
    table = get_matching_table(
        spark, f"{output_dir or new_checkpoint_path(spark, 'update')}/matching"
    )
    if not table.exists():
        table.create(
            get_valid_pairs(edges, *read_earliest_claims(spark, data_dir, 1)).frame
        )
    updated_edges = snapshot(apply_changes(edges, read_change_feed(spark, data_dir)))
    return update_matching(table, updated_edges.frame)


UPDATE_MATCHING_SQL = f"""{VIEWS_SQL},
old_pairs AS (SELECT src, dst FROM sound WHERE claim_id = (SELECT min(claim_id) FROM claim_ids)),
kept AS (FROM old_pairs SEMI JOIN merged USING (src, dst)),
used AS (SELECT unnest([src, dst]) FROM kept),
{greedy_pass_sql("added", "FROM merged WHERE src NOT IN (FROM used) AND dst NOT IN (FROM used)")}
SELECT src, dst, 'kept' AS status FROM kept
UNION ALL SELECT src, dst, 'dropped' FROM old_pairs ANTI JOIN merged USING (src, dst)
UNION ALL SELECT src, dst, 'added' FROM added"""
