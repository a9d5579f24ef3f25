"""Queries that replay stored tables through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.plans.workspace import new_checkpoint_path
from edgeloom.queries.claims import VERIFY_MATCHING_SQL
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    block_sql,
    read_change_feed,
    claims,
    read_friend_graph,
    read_friend_edges,
    greedy_pass_sql,
    parsed_lines_sql,
)
from edgeloom.sources.tables import read_table
from edgeloom.streaming.dynamic_graph import (
    DynamicMatching,
    GreedyMatching,
    VertexDegrees,
)
from edgeloom.streaming.feed import BlockActivity, CurrentEdges, ViolationAlerts
from edgeloom.streaming.ingest import EdgeFileIngest
from edgeloom.streaming.replay import replay_changes, replay_lines, replay_rows
from edgeloom.streaming.verdicts import ClaimVerdicts


def stream_edge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest edge files as a stream and count the lines per graph and undirected edge."""
    job = EdgeFileIngest(spark, output_dir or new_checkpoint_path(spark, "ingest"))
    return replay_lines(job, read_table(spark, data_dir, "graph_lines"))


INGESTED_EDGES_SQL = f"""
SELECT graph_name, src, dst, count(*) AS n_lines
FROM ({parsed_lines_sql("graph_lines")}) WHERE is_good GROUP BY ALL"""


def stream_current_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest state of each edge in the change feed."""
    job = CurrentEdges(spark, output_dir or new_checkpoint_path(spark, "current-edges"))
    return replay_changes(job, read_change_feed(spark, data_dir))


CURRENT_EDGES_SQL = f"{VIEWS_SQL} SELECT src, dst, op = 'add' AS present, changed_at, change_id FROM latest"


def stream_vertex_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vertex's degree before and after applying the change feed."""
    job_dir = output_dir or new_checkpoint_path(spark, "degrees")
    job = VertexDegrees(spark, job_dir, read_friend_graph(spark, data_dir))
    return replay_changes(job, read_change_feed(spark, data_dir))


CHANGED_DEGREES_SQL = f"""{VIEWS_SQL}
SELECT id, count(*) FILTER (stage = 'old') AS old_degree, count(*) FILTER (stage = 'new') AS degree
FROM (
    SELECT unnest([src, dst]) AS id, 'old' AS stage FROM simple
    UNION ALL SELECT unnest([src, dst]), 'new' FROM merged
    UNION ALL SELECT unnest([src, dst]), 'changed' FROM changes)
GROUP BY id"""


def stream_block_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count additions, removals and late-arriving changes per hour and block."""
    job = BlockActivity(
        spark, output_dir or new_checkpoint_path(spark, "block-activity")
    )
    return replay_changes(job, read_change_feed(spark, data_dir))


BLOCK_ACTIVITY_SQL = f"""{VIEWS_SQL}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, {block_sql()},
    count(*) FILTER (op = 'add') AS n_added, count(*) FILTER (op = 'remove') AS n_removed,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM changes GROUP BY ALL"""


def stream_greedy_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the added edges whose endpoints were both unmatched on arrival."""
    job = GreedyMatching(
        spark, output_dir or new_checkpoint_path(spark, "one-pass-matching")
    )
    return replay_changes(job, read_change_feed(spark, data_dir))


ARRIVAL_ORDER_MATCHING_SQL = f"""{VIEWS_SQL},
{greedy_pass_sql("kept", "FROM changes WHERE op = 'add'", "arrived_at, change_id")}
SELECT src, dst, change_id FROM kept"""


def stream_dynamic_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a maximal matching and return each vertex of the final graph with its mate."""
    job_dir = output_dir or new_checkpoint_path(spark, "dynamic-matching")
    job = DynamicMatching(spark, job_dir, read_friend_graph(spark, data_dir))
    return replay_changes(job, read_change_feed(spark, data_dir))


def stream_verify_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each claim's verification status, updated incrementally as its edges arrive."""
    job_dir = output_dir or new_checkpoint_path(spark, "verdicts")
    job = ClaimVerdicts(spark, job_dir, read_friend_edges(spark, data_dir))
    return replay_rows(job, claims(spark, data_dir), arrival="hash(src, dst)")


CLAIM_VERDICTS_SQL = f"SELECT claim_id, size, status FROM ({VERIFY_MATCHING_SQL})"


def stream_violation_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the changes that removed a claimed edge or connected two members of a vertex set."""
    job_dir = output_dir or new_checkpoint_path(spark, "alerts")
    vertex_sets = read_table(spark, data_dir, "vertex_sets")
    job = ViolationAlerts(spark, job_dir, claims(spark, data_dir), vertex_sets)
    return replay_changes(job, read_change_feed(spark, data_dir))


VIOLATION_ALERTS_SQL = f"""{VIEWS_SQL}
SELECT DISTINCT change_id, 'matched_edge_removed' AS kind, claim_id AS owner_id, src, dst
FROM changes JOIN claimed USING (src, dst) WHERE op = 'remove'
UNION ALL
SELECT change_id, 'members_linked', a.set_id, src, dst
FROM changes JOIN members a ON a.id = src JOIN members b ON b.id = dst AND b.set_id = a.set_id
WHERE op = 'add'"""
