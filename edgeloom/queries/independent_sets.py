"""Queries that generate, validate and repair independent sets of the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import resumable
from edgeloom.operators import (
    coloring,
    hub_first,
    independent_sets,
    random_sets,
    repair,
    verification,
)
from edgeloom.plans.workspace import new_persistent_path, new_checkpoint_path
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    read_friend_graph,
    materialize_friend_graph,
    vertex_attrs,
    vertex_sets,
)
from edgeloom.sources.tables import create_summary_table

_TRACE_SCHEMA = (
    "round int, n_selected bigint, n_vertices_left bigint, n_edges_left bigint"
)


def mark_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices, marking each with probability 1 / degree."""
    return random_sets.mark_vertices(
        vertex_attrs(spark, data_dir), read_friend_graph(spark, data_dir)
    )


def resolve_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input's marked vertices, flagging those kept after random conflict resolution."""
    marked = vertex_attrs(spark, data_dir).filter("marked")
    return random_sets.resolve_marks(marked, read_friend_graph(spark, data_dir))


def independent_set_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an independent set from one round of random marking and conflict resolution."""
    edges = materialize_friend_graph(spark, data_dir)
    return random_sets.run_independent_set_round(vertex_attrs(spark, data_dir), edges)


def maximal_independent_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: random_sets.SelectionRule = random_sets.lowest_draw,
) -> DataFrame:
    """Return each vertex's membership in a random maximal independent set and the deciding round.

    The remaining graph size after each round is written to the ``trace`` table.
    """
    result = random_sets.maximal_independent_set(
        read_friend_graph(spark, data_dir), vertex_attrs(spark, data_dir), rule=rule
    )
    trace = create_summary_table(spark, result.trace, _TRACE_SCHEMA)
    trace.coalesce(1).write.parquet(
        f"{output_dir or new_checkpoint_path(spark, 'independent-set')}/trace"
    )
    return result.vertices


def coin_toss_independent_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``maximal_independent_set`` with random marking and conflict resolution.

    This is slower than the default rule but produces a larger set.
    """
    return maximal_independent_set(
        spark, data_dir, output_dir, random_sets.marks_and_coins
    )


def max_degree_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an independent set by repeatedly selecting the vertex of highest remaining degree."""
    return hub_first.max_degree_independent_set(read_friend_graph(spark, data_dir))


def round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the remaining graph after removing each highest-degree vertex and its neighbours."""
    return hub_first.hub_first_trace(read_friend_graph(spark, data_dir))


def low_degree_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal independent set that prioritizes low-degree vertices."""
    return independent_sets.low_degree_independent_set(
        materialize_friend_graph(spark, data_dir)
    )


def resumable_independent_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the maximal independent set by stored weights, stopping once and then resuming."""
    base_dir = output_dir or new_persistent_path(spark, "resumable-set")
    job_args = (
        read_friend_graph(spark, data_dir),
        vertex_attrs(spark, data_dir),
        f"{base_dir}/progress",
        f"{base_dir}/independent_set",
    )
    resumable.run_resumable_independent_set(*job_args, max_passes=1)
    resumable.run_resumable_independent_set(*job_args)
    return spark.read.schema("id bigint").parquet(f"{base_dir}/independent_set")


def verify_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored set is independent and maximal, and count its violations."""
    edges = materialize_friend_graph(spark, data_dir)
    return verification.verify_independent_sets(edges, vertex_sets(spark, data_dir))


VERIFY_INDEPENDENT_SET_SQL = f"""{VIEWS_SQL},
conflicts AS (
    SELECT a.set_id
    FROM simple JOIN members a ON a.id = src JOIN members b ON b.id = dst AND b.set_id = a.set_id),
covered AS (SELECT DISTINCT set_id, unnest([id, other]) FROM members JOIN spokes USING (id)),
unknown_members AS (FROM members ANTI JOIN degrees USING (id)),
counts AS (
    SELECT set_id,
        (SELECT count(*) FROM members WHERE set_id = s.set_id) AS size,
        (SELECT count(*) FROM unknown_members WHERE set_id = s.set_id) AS n_unknown,
        (SELECT count(*) FROM conflicts WHERE set_id = s.set_id) AS n_conflicts,
        (SELECT count(*) FROM degrees)
            - (SELECT count(*) FROM covered WHERE set_id = s.set_id) AS n_uncovered
    FROM set_ids s)
SELECT *, n_conflicts = 0 AS is_independent, n_conflicts + n_uncovered = 0 AS is_maximal
FROM counts"""


def repair_independent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each stored set into a maximal independent set, prioritizing existing members."""
    edges = materialize_friend_graph(spark, data_dir)
    return repair.repair_independent_sets(edges, vertex_sets(spark, data_dir))


def independent_set_coloring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a colour so that no two adjacent vertices share one."""
    return coloring.color_by_independent_sets(materialize_friend_graph(spark, data_dir))
